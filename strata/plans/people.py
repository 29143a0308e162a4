"""People registered more than once, by birth date and nearly equal names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.components import connected_components, saved


def repeated_registrations(registrations: DataFrame, demographics: DataFrame) -> DataFrame:
    """Group registrations that seem to be of one person.

    ``registrations`` has the string ``registration``, which is unique and not
    null, and ``cst_key``, ``cst_firstname`` and ``cst_lastname`` of Silver
    customers; ``demographics`` has ``cid`` and ``bdate``. Two registrations match
    when they share one of their birth dates and their full names, in any case,
    are equal or differ by one character inserted, removed or replaced. Matches
    of matches belong together too. Registrations without a birth date, or with a
    null or empty first or last name, match none.

    Returns (registration, person) for every registration in a group of two or
    more; ``person`` is the group's smallest registration in binary text order.

    Equal names of a birth date are one name to compare, and names never meet in
    pairs, so a birth date that very many people share is spread like any other.
    A name of n characters is sent out n + 1 times.
    """
    name = F.lower(F.concat_ws(" ", "cst_firstname", "cst_lastname")).alias("name")
    named = registrations.where("cst_firstname <> '' AND cst_lastname <> ''").select("registration", "cst_key", name)
    born = demographics.where("bdate IS NOT NULL").select(F.col("cid").alias("cst_key"), "bdate").distinct()
    known = saved(named.join(born, "cst_key").select("bdate", "name", "registration"))
    names = saved(known.groupBy("bdate", "name").agg(F.min("registration").alias("first")))
    equal = known.join(names, ["bdate", "name"]).select("registration", "first")
    return connected_components(equal.unionByName(_one_character_apart(names))).select(
        F.col("node").alias("registration"), F.col("component").alias("person")
    )


def _one_character_apart(names: DataFrame) -> DataFrame:
    """Links that connect names (bdate, name, first) of a birth date that are one edit apart.

    Each name is written out whole and without each of its characters. Names that
    agree without the character at one place differ by a replacement there, and a
    name that equals another one's shortened form lacks just that character.
    """
    at = F.explode(F.sequence(F.lit(0), F.length("name")))
    shortened = F.expr("IF(at = 0, name, concat(substring(name, 1, at - 1), substring(name, at + 1)))")
    forms = names.select("bdate", "name", "first", at.alias("at")).select("bdate", "first", "at", shortened.alias("form"))
    whole = F.min(F.when(F.col("at") == 0, F.col("first"))).over(Window.partitionBy("bdate", "form"))
    replaced = F.min("first").over(Window.partitionBy("bdate", "form", "at"))
    found = forms.withColumn("whole", whole).withColumn("replaced", replaced)
    other = F.explode(F.array_distinct(F.array("whole", "replaced"))).alias("other")
    return found.select(F.col("first").alias("registration"), other).where("registration <> other").toDF("registration", "first")
