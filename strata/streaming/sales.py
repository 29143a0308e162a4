"""Streaming loads of sales lines into Silver, the fact, and daily totals.

Sources are folders of Parquet files read with the declared feed schema;
each micro-batch takes up to ``max_files`` new files. Sinks keep
a checkpoint, so a stopped query resumes where it left off: the file sink
commits each batch once through its metadata log, and the daily totals are
written per batch id, which makes a replayed batch overwrite itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators.latest import latest_per_key
from strata.plans import gold, silver
from strata.plans.gold import with_star
from strata.sources.feeds import CRM_SALES_INFO
from strata.sources.warehouse import path_exists


# New files that one micro-batch takes at most.
MAX_FILES = 1000


def feed_source(feed: str, is_folder: bool) -> tuple[str, str]:
    """Folder and file filter under which a stream finds a feed stored as one file or as a folder of part files."""
    folder, _, name = feed.rpartition("/")
    return (feed, "*.parquet") if is_folder else (folder, name)


def sales_stream(
    spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", max_files: int = MAX_FILES
) -> DataFrame:
    """Raw sales lines as an unbounded stream from ``source_dir``."""
    return (
        spark.readStream.schema(CRM_SALES_INFO.schema)
        .option("maxFilesPerTrigger", max_files)
        .option("pathGlobFilter", file_glob)
        .parquet(source_dir)
    )


def _start(writer, trigger_interval: str | None) -> StreamingQuery:
    """Start a query: with an interval it runs continuously; without one it
    processes what has arrived and stops (and can be started again later)."""
    if trigger_interval:
        return writer.trigger(processingTime=trigger_interval).start()
    return writer.trigger(availableNow=True).start()


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_silver_sales(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    trigger_interval: str | None = None,
    max_files: int = MAX_FILES,
) -> StreamingQuery:
    """Start cleaning streamed lines into a Parquet Silver sales table."""
    cleaned = silver.silver_sales(sales_stream(spark, source_dir, file_glob, max_files))
    writer = cleaned.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink_dir)
    return _start(writer.outputMode("append"), trigger_interval)


def stream_silver_sales(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str, file_glob: str = "*.parquet"
) -> DataFrame:
    """Clean every line that has arrived exactly as the Silver load does,
    append it to the Silver table, and return the table. Late or out-of-order
    lines are treated like all others."""
    _finish(start_silver_sales(spark, source_dir, sink_dir, checkpoint, file_glob))
    return spark.read.parquet(sink_dir)


def start_fact_sales(
    spark: SparkSession,
    source_dir: str,
    dim_products: DataFrame,
    dim_customers: DataFrame,
    sink_dir: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    trigger_interval: str | None = None,
    max_files: int = MAX_FILES,
) -> StreamingQuery:
    """Start appending fact rows for streamed lines, looking up surrogate keys
    in the published dimensions (stream-static left joins; fan-out kept).

    The static side of a stream-static join is read again for every
    micro-batch, so pass stored dimension tables, not lazily built ones.
    """
    cleaned = silver.silver_sales(sales_stream(spark, source_dir, file_glob, max_files))
    fact = gold.fact_sales(cleaned, dim_products, dim_customers)
    writer = fact.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink_dir)
    return _start(writer.outputMode("append"), trigger_interval)


def stream_fact_sales(
    spark: SparkSession,
    source_dir: str,
    dim_products: DataFrame,
    dim_customers: DataFrame,
    sink_dir: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
) -> DataFrame:
    """Append fact rows for every line that has arrived; returns the table."""
    _finish(start_fact_sales(spark, source_dir, dim_products, dim_customers, sink_dir, checkpoint, file_glob))
    return spark.read.parquet(sink_dir)


def daily_totals(sales: DataFrame) -> DataFrame:
    """Lines, units and revenue per non-NULL cleaned order date."""
    return (
        sales.filter(F.col("sls_order_dt").isNotNull())
        .groupBy(F.col("sls_order_dt").alias("order_date"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            F.sum("sls_quantity").cast("bigint").alias("quantity"),
            F.sum("sls_sales").cast("decimal(28,4)").alias("revenue"),
        )
    )


def start_daily_revenue(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    trigger_interval: str | None = None,
    max_files: int = MAX_FILES,
) -> StreamingQuery:
    """Start maintaining per-day totals from streamed lines.

    The aggregation keeps one state row per day with no watermark, so a line
    for any day, however late, still updates it. Each micro-batch emits the
    days it changed; they are written under their batch id, and the current
    table is the latest emitted row per day.
    """
    totals = daily_totals(silver.silver_sales(sales_stream(spark, source_dir, file_glob, max_files)))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir}/updates/batch={batch_id}")

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return _start(writer, trigger_interval)


def stream_daily_revenue(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str, file_glob: str = "*.parquet"
) -> DataFrame:
    """Bring the per-day totals up to date with every line that has arrived."""
    _finish(start_daily_revenue(spark, source_dir, sink_dir, checkpoint, file_glob))
    return read_daily_revenue(spark, sink_dir)


def read_daily_revenue(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The current per-day totals: the row of the latest batch for each day."""
    schema = "order_date date, lines long, quantity long, revenue decimal(28,4), batch long"
    if path_exists(spark, f"{sink_dir}/updates"):
        updates = spark.read.schema(schema).parquet(f"{sink_dir}/updates")
    else:
        updates = spark.createDataFrame([], schema)
    latest = latest_per_key(updates, "order_date", [F.col("batch").desc()])
    return latest.select("order_date", "lines", "quantity", "revenue")


# Reference SQL (DuckDB) over the raw feeds: the per-day totals the stream
# converges to once the whole feed has arrived.
def _daily_revenue_sql() -> str:
    return with_star(
        "SELECT sls_order_dt AS order_date, count(*)::BIGINT AS lines, sum(sls_quantity)::BIGINT AS quantity,"
        " sum(sls_sales)::DECIMAL(28,4) AS revenue FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1"
    )


STREAM_DAILY_REVENUE_SQL = _daily_revenue_sql()
