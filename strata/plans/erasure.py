"""Erasing customers' personal data from all layers, and setting bad rows aside."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import strip_key_prefix, strip_key_separators
from strata.operators.joins import broadcast_if_small, flag_candidates
from strata.plans.refresh import bronze_tables, feed_rules, load_bronze, load_silver, publish_gold
from strata.session import checkpoint_dir
from strata.sources.feeds import FEEDS
from strata.sources.warehouse import Warehouse


def without_customers(raw: dict[str, DataFrame], requests: DataFrame) -> dict[str, DataFrame]:
    """The Bronze tables without the personal data of the customers in ``requests`` (cst_id).

    Their customer numbers are those of any row with a requested id. Rows with such an
    id or number go, in whichever form a feed writes the number. Sales lines stay, but
    lose the customer's id; only lines that may hold a requested id are shuffled.
    """
    checkpoint_dir(requests.sparkSession)
    ids = requests.select(F.col("cst_id").cast("long").alias("_id")).where("_id IS NOT NULL").distinct().checkpoint(eager=True)
    customers = raw["crm_cust_info"]
    numbers = customers.join(broadcast_if_small(ids), F.col("cst_id") == F.col("_id"), "left_semi")
    numbers = broadcast_if_small(numbers.select(F.trim("cst_key").alias("_number")).distinct().checkpoint(eager=True))
    sales = flag_candidates(raw["crm_sales_info"], "sls_cust_id", ids, "_asked")
    ids = broadcast_if_small(ids)

    def without(df: DataFrame, number: Column) -> DataFrame:
        return df.join(numbers, number == F.col("_number"), "left_anti")

    names = raw["crm_sales_info"].columns
    columns = [F.when(F.col("_id").isNull(), F.col(c)).alias(c) if c == "sls_cust_id" else F.col(c) for c in names]
    asked = sales.where("_asked").join(ids, F.col("sls_cust_id") == F.col("_id"), "left").select(*columns)
    return raw | {
        "crm_cust_info": without(customers.join(ids, F.col("cst_id") == F.col("_id"), "left_anti"), F.trim("cst_key")),
        "erp_cust_az12": without(raw["erp_cust_az12"], strip_key_prefix("cid")),
        "erp_loc_a101": without(raw["erp_loc_a101"], strip_key_separators("cid")),
        "crm_sales_info": sales.where("NOT _asked").select(*names).union(asked),
    }


def _sizes(store: Warehouse) -> dict[tuple[str, str], int]:
    tables = [(layer, name) for layer in ("bronze", "silver") for name in FEEDS]
    tables += [("gold", name) for name in ("dim_customers", "dim_products", "fact_sales")]
    return {table: store.read(*table).count() for table in tables}


def erase_customers(store: Warehouse, requests: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Rewrite all layers of a refreshed ``store`` without the customers in ``requests`` (cst_id).

    Returns (layer, table_name, rows_before, rows_after, ids_cleared), one row per
    table; ``ids_cleared`` counts sales lines that lost their customer id. Replaced
    versions that ``store`` wrote are deleted. If versions of earlier runs remain,
    the call fails after erasing and names their folders, which then have to be
    deleted by hand. Feeds outside the store, and files in the checkpoint folder
    until Spark removes them, are not touched.
    """
    before = _sizes(store)
    raw = bronze_tables(store)
    held = raw["crm_sales_info"].where("sls_cust_id IS NOT NULL").count()
    load_bronze(store, without_customers(raw, requests))
    cleared = held - store.read("bronze", "crm_sales_info").where("sls_cust_id IS NOT NULL").count()
    load_silver(store, as_of)
    publish_gold(store)
    left = store.remove_replaced()
    if left:
        raise RuntimeError(f"earlier versions still hold the erased rows; delete {', '.join(left)}")
    rows = [
        (layer, name, before[layer, name], n, cleared if name == "crm_sales_info" else 0)
        for (layer, name), n in _sizes(store).items()
    ]
    return store.spark.createDataFrame(
        rows, "layer string, table_name string, rows_before long, rows_after long, ids_cleared long"
    )


#: The column that tells a reader which record a row stands for.
RECORD_KEYS = {
    "crm_cust_info": "cst_key",
    "crm_prd_info": "prd_id",
    "crm_sales_info": "sls_ord_num",
    "erp_cust_az12": "cid",
    "erp_loc_a101": "cid",
    "erp_px_cat_g1v2": "id",
}
#: Silver discards this column, so nothing in it is bad.
UNUSED = "prd_end_dt"
FAULTS = "faults"


def with_faults(df: DataFrame, name: str) -> DataFrame:
    """Add ``faults``: (column_name, rule, bad_value) of every value that the feed's Silver load cannot accept."""
    found = [
        F.when(broken, F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), F.col(c).cast("string").alias("bad_value")))
        for c, rule, broken in feed_rules(name)
        if c != UNUSED
    ]
    return df.withColumn(FAULTS, F.array_compact(F.array(*found)))


def quarantine_refresh(store: Warehouse, raw: dict[str, DataFrame], as_of: dt.date | str | None = None) -> DataFrame:
    """Refresh all layers from the rows of ``raw`` without bad values, and set the others aside.

    The rows set aside are stored whole, with their faults, in ``bronze.<feed>_set_aside``.
    Returns (table_name, record_key, column_name, rule, bad_value), one row per bad
    value. Each run replaces what the last one stored.
    """
    marked = {name: with_faults(df, name) for name, df in raw.items()}
    store.create_layers()
    aside = {f"{name}_set_aside": df.where(F.size(FAULTS) > 0) for name, df in marked.items()}
    store.overwrite_all("bronze", aside, record=False)
    load_bronze(store, {name: df.where(F.size(FAULTS) == 0).drop(FAULTS) for name, df in marked.items()})
    load_silver(store, as_of)
    publish_gold(store)
    frames = [
        store.read("bronze", f"{name}_set_aside").select(
            F.lit(name).alias("table_name"), F.col(key).cast("string").alias("record_key"), F.inline(FAULTS)
        )
        for name, key in RECORD_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, frames)
