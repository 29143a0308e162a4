"""From raw documents to training shards, in five stages.

Each stage is a function of (spark, docs, tables_dir). ``run`` writes what a
stage keeps as Parquet and reads it again for the next one, so a lost executor
never costs more than the stage that it worked on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontaminate, jobs, mixing, sharding, simhash
from strata.session import checkpoint_dir

#: When training sees a document; kept from the source mix until shards are cut.
DUE = "due in training"
#: Column for what a stage works out, under a name that documents don't have.
FOUND = "found by stage"


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose expected toxicity grade is low."""
    model = jobs.toxicity_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    scored = docs.select(row, model.column(spark, F.col("text")).alias("severity"))
    return scored.where(F.col("severity") < jobs.TOXIC).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents without benchmark passages."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until sources have their target weights, in training order.

    Adds the column DUE; documents must not have one of that name.
    """
    if {DUE, FOUND} & set(docs.columns):
        raise ValueError(f"documents already have a column named {DUE!r} or {FOUND!r}")
    return mixing.training_order(mixing.mix(docs, mixing.words(F.col("text")), into=FOUND), into=FOUND, due=DUE)


def cut_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each document's shard and its slot in it; shards and slots follow the training order.

    Where documents have a column ``shard`` or ``slot`` of their own, it stays, and the
    new one gets an underscore at its end.
    """
    placed = sharding.shard(docs, sharding.stored_bytes(F.col("text")), F.struct(f"`{DUE}`", "doc_id"), into=FOUND)
    added = {name + "_" * (name in docs.columns): F.col(f"`{FOUND}`.{name}") for name in ("shard", "slot")}
    return placed.withColumns(added).drop(FOUND, DUE)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on the documents table; the result is the last stage's."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
