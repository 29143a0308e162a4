"""The six raw CRM and ERP feeds: declared schemas and readers.

Schemas are declared, never inferred. Columns bind by position, every column
is nullable, and strings other than date texts are bounded to 50 characters.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Upper bound, in characters, of every bounded string column.
MAX_STRING_CHARS = 50


@dataclass(frozen=True)
class FeedSpec:
    """A raw feed: its table name, declared schema and unbounded text columns."""

    name: str
    schema: T.StructType
    date_text_columns: tuple[str, ...] = ()
    csv_file: str = ""

    @property
    def bounded_columns(self) -> list[str]:
        return [
            f.name
            for f in self.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in self.date_text_columns
        ]


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        dtype = {"string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType()}[type_name]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


CRM_CUST_INFO = FeedSpec(
    "crm_cust_info",
    _schema(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string,"
        " cst_marital_status string, cst_gndr string, cst_create_date string"
    ),
    ("cst_create_date",),
    "source_crm/cust_info.csv",
)
CRM_PRD_INFO = FeedSpec(
    "crm_prd_info",
    _schema(
        "prd_id bigint, prd_key string, prd_nm string, prd_cost string, prd_line string,"
        " prd_start_dt string, prd_end_dt string"
    ),
    ("prd_start_dt", "prd_end_dt"),
    "source_crm/prd_info.csv",
)
CRM_SALES_INFO = FeedSpec(
    "crm_sales_info",
    _schema(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int,"
        " sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
    ),
    (),
    "source_crm/sales_details.csv",
)
ERP_CUST_AZ12 = FeedSpec(
    "erp_cust_az12", _schema("cid string, bdate string, gen string"), ("bdate",), "source_erp/CUST_AZ12.csv"
)
ERP_LOC_A101 = FeedSpec("erp_loc_a101", _schema("cid string, cntry string"), (), "source_erp/LOC_A101.csv")
ERP_PX_CAT_G1V2 = FeedSpec(
    "erp_px_cat_g1v2",
    _schema("id string, cat string, subcat string, maintenance string"),
    (),
    "source_erp/PX_CAT_G1V2.csv",
)

FEEDS: dict[str, FeedSpec] = {
    spec.name: spec
    for spec in (CRM_CUST_INFO, CRM_PRD_INFO, CRM_SALES_INFO, ERP_CUST_AZ12, ERP_LOC_A101, ERP_PX_CAT_G1V2)
}

# A sentinel that never occurs in the feeds, so that an unquoted empty CSV
# field and a quoted empty string ("") can be told apart.
_CSV_NULL_SENTINEL = "\u0001"


def feed_path(feeds_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of one feed inside a feeds folder."""
    if fmt == "parquet":
        return os.path.join(feeds_dir, f"{name}.parquet")
    return os.path.join(feeds_dir, FEEDS[name].csv_file)


def read_feed(spark: SparkSession, feeds_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw feed with its declared schema.

    Parquet feeds bind by position whatever their columns are called; another
    number of columns, or a column of another type, fails the read. CSV feeds skip the header, bind by position, keep
    spaces and fail on a malformed row; an unquoted empty field is NULL and a
    quoted empty field is the empty string. Quoted text may hold line breaks, so
    one task reads a whole file: deliver large feeds as folders of many files.
    """
    spec = FEEDS[name]
    path = feed_path(feeds_dir, name, fmt)
    if fmt == "parquet":
        return bind_by_position(spark.read.parquet(path), spec)
    if fmt == "csv":
        return (
            spark.read.schema(spec.schema)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("escape", '"')
            .option("multiLine", True)
            .option("nullValue", _CSV_NULL_SENTINEL)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("enforceSchema", True)
            .csv(path)
        )
    raise ValueError(f"unsupported feed format: {fmt}")


def write_csv_feed(df: DataFrame, feeds_dir: str, name: str, rows_per_file: int = 500_000) -> None:
    """Write a feed as a folder of UTF-8 CSV files that ``read_feed`` reads back value by value.

    Each file has a header line and at most ``rows_per_file`` rows, since one task reads it whole. NULL is an empty field, an empty string is ``""``,
    and quotes inside text are doubled.
    """
    (
        df.write.option("header", True)
        .option("maxRecordsPerFile", rows_per_file)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(feed_path(feeds_dir, name, "csv"))
    )


def bind_by_position(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """The declared columns, taken from ``df`` in order; an int may stand for a bigint."""
    found, wanted = ([f.dataType.simpleString() for f in s.fields] for s in (df.schema, spec.schema))
    fits = len(found) == len(wanted) and all(a == b or (a, b) == ("int", "bigint") for a, b in zip(found, wanted))
    if not fits:
        raise ValueError(f"{spec.name} needs columns of types {wanted}, but has {found}")
    return df.select(
        *[F.col(f"`{c}`").cast(f.dataType).alias(f.name) for c, f in zip(df.columns, spec.schema.fields)]
    )


def read_feeds(spark: SparkSession, feeds_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read all six feeds; returns a name -> DataFrame mapping."""
    return {name: read_feed(spark, feeds_dir, name, fmt) for name in FEEDS}


def enforce_bounds(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Fail the job on a bounded string longer than 50 characters.

    Lengths are counted in characters. The check runs inside the write's own
    projection, so it costs no extra scan and a violation aborts the write.
    """
    cols = []
    for f in spec.schema.fields:
        c = F.col(f.name)
        if f.name in spec.bounded_columns:
            c = F.when(
                F.length(c) > MAX_STRING_CHARS,
                F.raise_error(
                    F.concat(
                        F.lit(f"{spec.name}.{f.name} exceeds {MAX_STRING_CHARS} characters: "),
                        c,
                    )
                ),
            ).otherwise(c)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)
