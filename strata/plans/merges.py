"""Incremental merges of raw batches into Silver tables.

Batches may come in any size and order; after all of them, the merged table
equals the full Silver load over every row received.

A merge computes only the keys that its batch names; all other rows pass through
from the stored table without a shuffle. The result is written as a new version,
and the table switches to it at once. A merge that stops anywhere therefore leaves
the old version or the new one, and running it again gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.joins import broadcast_if_small
from strata.operators.latest import latest_per_key
from strata.plans import silver
from strata.session import checkpoint_dir
from strata.sources.feeds import CRM_CUST_INFO, CRM_PRD_INFO, bind_by_position
from strata.sources.warehouse import Warehouse

CUSTOMERS = "crm_cust_info"
# Stored merge state: the raw row that currently wins for each customer id.
CUSTOMER_STATE = "crm_cust_info_latest_raw"
# Stored merge state: every raw product version received, tagged by batch.
PRODUCT_STATE = "crm_prd_info_received"
# The product history with each version's full raw key, by which later batches find it.
PRODUCT_HISTORY = "crm_prd_info_history"
FULL_KEY = "_full_key"


def _keys(batch: DataFrame, column: str) -> DataFrame:
    """The distinct keys of a batch, written once and broadcast if they are few."""
    checkpoint_dir(batch.sparkSession)
    return broadcast_if_small(batch.select(F.col(column).alias("_key")).distinct().checkpoint(eager=True))


def merge_customer_batch(store: Warehouse, batch: DataFrame) -> DataFrame:
    """Merge one batch of raw customer rows into the Silver customers by cst_id, and return them.

    For each id in the batch, the stored winner competes with the batch's rows
    under the Silver choice (greatest raw create-date text, undated first, then
    the tie columns). The winners are switched first and the cleaned table is
    derived from them, so a merge that stopped in between is completed by the next run.
    """
    store.create_layers()
    store.create_table("silver", CUSTOMER_STATE, CRM_CUST_INFO.schema)
    incoming = bind_by_position(batch, CRM_CUST_INFO).where("cst_id IS NOT NULL")
    keys, state = _keys(incoming, "cst_id"), store.read("silver", CUSTOMER_STATE)
    same = F.col("cst_id") == F.col("_key")
    rivals = state.join(keys, same, "left_semi").unionByName(incoming)
    winners = latest_per_key(rivals, "cst_id", silver.latest_customer_order())
    store.overwrite("silver", CUSTOMER_STATE, state.join(keys, same, "left_anti").unionByName(winners), record=False)
    store.overwrite("silver", CUSTOMERS, silver.clean_customer_columns(store.read("silver", CUSTOMER_STATE)))
    return store.read("silver", CUSTOMERS)


def merge_product_batch(store: Warehouse, batch: DataFrame, batch_id: str) -> DataFrame:
    """Merge one batch of raw product versions into the product history, and return it.

    The batch's rows replace any that an earlier attempt stored under the same
    ``batch_id``, so a batch takes effect once. Only the full product keys that the
    batch names get their validity ranges derived anew; other keys keep their rows.
    """
    spark = store.spark
    store.create_layers()
    received = T.StructType([*CRM_PRD_INFO.schema.fields, T.StructField("_batch", T.StringType(), True)])
    store.create_table("silver", PRODUCT_STATE, received)
    history = silver.silver_products(spark.createDataFrame([], CRM_PRD_INFO.schema), full_key_column=FULL_KEY).schema
    store.create_table("silver", PRODUCT_HISTORY, history)
    incoming = bind_by_position(batch, CRM_PRD_INFO)
    keys = _keys(incoming, "prd_key")
    earlier = store.read("silver", PRODUCT_STATE).where(F.col("_batch") != batch_id)
    store.overwrite("silver", PRODUCT_STATE, earlier.unionByName(incoming.withColumn("_batch", F.lit(batch_id))), record=False)

    affected = store.read("silver", PRODUCT_STATE).join(keys, F.col("prd_key").eqNullSafe(F.col("_key")), "left_semi")
    derived = silver.silver_products(affected.drop("_batch"), full_key_column=FULL_KEY)
    untouched = store.read("silver", PRODUCT_HISTORY).join(keys, F.col(FULL_KEY).eqNullSafe(F.col("_key")), "left_anti")
    store.overwrite("silver", PRODUCT_HISTORY, untouched.unionByName(derived))
    return store.read("silver", PRODUCT_HISTORY).drop(FULL_KEY)
