"""Allow or block URLs by rules, and by boosted trees where no rule fits.

The trees read only how a URL is written: its length, depth, share of digits,
character entropy and parameters, and how often URLs with the same host suffix
are blocked among the labelled ones.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.components import saved
from strata.operators.joins import broadcast_if_small

MAX_SAMPLE = 20_000
FEATURES = ["length", "host_length", "depth", "digits", "entropy", "parameters", "value_length", "suffix_blocked", "suffix_share"]
#: Labelled URLs that a suffix must have to count half as much as the average.
PRIOR = 20.0


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host and its subdomains, where the path starts with the rest of ``prefix``."""

    verdict: str
    prefix: str

    def fits(self, host: Column, path: Column) -> Column:
        own, slash, rest = self.prefix.partition("/")
        return ((host == own) | host.endswith("." + own)) & path.startswith(slash + rest)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty for null and for texts without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def apply_rules(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(prefix, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<prefix:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.prefix)):
        named = F.struct(F.lit(rule.prefix).alias("prefix"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(rule.fits(host, path), named).otherwise(found)
    return found


def suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def entropy(text: Column) -> Column:
    """Bits per character, from how often each character occurs."""
    n = F.length(text)
    counts = F.transform(F.array_distinct(F.split(text, "")), lambda c: (n - F.length(F.replace(text, c, F.lit("")))).cast("double"))
    spread = F.aggregate(counts, F.lit(0.0), lambda total, k: total + F.when(k > 0, k * F.log2(k)).otherwise(0.0))
    return F.when(n > 0, F.log2(n) - spread / F.greatest(n, F.lit(1))).otherwise(0.0)


def lexical(urls: DataFrame, suffixes: DataFrame, blocked_share: float) -> DataFrame:
    """Add FEATURES to rows with ``url``, ``host`` and ``path``."""
    url = F.coalesce("url", F.lit(""))
    n = F.greatest(F.length(url), F.lit(1))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    known = urls.join(broadcast_if_small(suffixes), suffix(F.col("host")) == F.col("suffix"), "left")
    return known.select(
        *urls.columns,
        F.length(url).alias("length"),
        F.length("host").alias("host_length"),
        F.regexp_count("path", F.lit("/[^/]")).alias("depth"),
        ((F.length(url) - F.length(F.translate(url, string.digits, ""))) / n).alias("digits"),
        entropy(url).alias("entropy"),
        F.regexp_count(query, F.lit("[^&]+")).alias("parameters"),
        F.length(query).alias("value_length"),
        F.coalesce("suffix_blocked", F.lit(blocked_share)).alias("suffix_blocked"),
        F.coalesce("suffix_share", F.lit(0.0)).alias("suffix_share"),
    )


@dataclass
class UrlModel:
    suffixes: DataFrame
    blocked_share: float
    trees: Model | None

    def verdicts(self, urls: DataFrame) -> DataFrame:
        """Add ``guess``, allow or block, to rows with ``url``, ``host`` and ``path``."""
        if self.trees is None:
            return urls.withColumn("guess", F.lit("block" if self.blocked_share > 0.5 else "allow"))
        ready = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
            lexical(urls, self.suffixes, self.blocked_share)
        )
        guess = F.when(F.col("prediction") > 0.5, "block").otherwise("allow")
        return self.trees.transform(ready).select(*urls.columns, guess.alias("guess"))


def fit_urls(
    labelled: DataFrame, pages: DataFrame | None = None, max_sample: int = MAX_SAMPLE, trees: int = 12, depth: int = 4
) -> UrlModel:
    """Fit on rows with ``url``, ``host``, ``path`` and ``blocked`` (0 or 1).

    How often a suffix is blocked is counted over all different labelled URLs, and
    how common it is over ``pages`` (with ``host``; by default the labelled rows).
    The trees are fitted on at most ``max_sample`` different URLs, those with the
    smallest hash. If they don't hold both kinds, every URL gets the kind they have
    (allow if there are none).
    """
    labels = labelled.where("url IS NOT NULL").groupBy("url", "host", "path").agg(F.max("blocked").alias("blocked"))
    ending = suffix(F.col("host")).alias("suffix")
    of_labels = labels.groupBy(ending).agg(F.count("*").alias("n"), F.sum("blocked").alias("b"))
    of_pages = (labelled if pages is None else pages).groupBy(ending).agg(F.count("*").alias("pages"))
    counts = saved(of_pages.join(of_labels, "suffix", "full").na.fill(0, ["n", "b", "pages"]))
    n, blocked, total = (x or 0 for x in counts.agg(F.sum("n"), F.sum("b"), F.sum("pages")).first())
    share = blocked / max(1, n)
    suffixes = counts.select(
        "suffix",
        ((F.col("b") + PRIOR * share) / (F.col("n") + PRIOR)).alias("suffix_blocked"),
        (F.col("pages") / max(1, total)).alias("suffix_share"),
    )
    sample = saved(labels.orderBy(F.xxhash64("url"), "url").limit(max_sample))
    least, most = sample.agg(F.min("blocked"), F.max("blocked")).first()
    if least == most:
        return UrlModel(suffixes, float(most or 0), None)
    ready = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(lexical(sample, suffixes, share))
    boosted = GBTClassifier(labelCol="blocked", maxIter=trees, maxDepth=depth, seed=5)
    return UrlModel(suffixes, share, boosted.fit(ready.select("features", F.col("blocked").cast("double").alias("blocked"))))


def judge(pages: DataFrame, rules: Sequence[Rule], labelled: DataFrame | None = None) -> DataFrame:
    """Verdict for every page.

    ``pages`` has ``page_id`` and ``url``. Returns ``page_id``, ``host``, ``path``,
    ``rule`` (the longest rule that fits, or null), ``verdict`` (the rule's,
    else the trees') and ``guess`` (the trees' verdict in any case), one row per
    input row. The trees learn from ``labelled`` (url, blocked), or by default
    from the pages that rules decide. A null url has no host and no path and is
    judged like an empty one.
    """

    def parsed(df: DataFrame) -> DataFrame:
        host, path = host_and_path(F.col("url"))
        return df.withColumns({"host": host, "path": path})

    read = parsed(pages.select("page_id", "url")).withColumn("found", apply_rules(F.col("host"), F.col("path"), rules))
    if labelled is None:
        learned = read.where("found IS NOT NULL").withColumn("blocked", (F.col("found.verdict") == "block").cast("int"))
    else:
        learned = parsed(labelled.select("url", "blocked"))
    judged = fit_urls(learned.select("url", "host", "path", "blocked"), read).verdicts(read)
    return judged.select(
        "page_id", "host", "path", F.col("found.prefix").alias("rule"), F.coalesce("found.verdict", "guess").alias("verdict"), "guess"
    )
