"""Allow or block pages by their addresses.

A short list of rules decides the addresses it covers. Those decisions are the
labels from which FP-growth mines combinations of address tokens (host labels
and path words) that nearly always go with one verdict. The mined combinations,
pruned by support and confidence, judge the addresses that the list leaves
open; they are matched through an index from tokens to combinations.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Host and start of path, with the verdict for everything below them.
LISTED = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
MIN_SUPPORT, MIN_CONFIDENCE = 0.01, 0.8


def host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(_part(url, 1), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", group)


def listed_rule(host_name: Column, page_path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the page's or above it and whose path starts the page's; else null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        below = (host_name == name) | host_name.endswith(f".{name}")
        fits.append(F.when(below & page_path.startswith(slash + start), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def tokens(host_name: Column, page_path: Column) -> Column:
    """Distinct host labels and path words, in order. Numbers are left out: they name single pages."""
    labels = F.transform(F.split(host_name, r"\."), lambda x: F.concat(F.lit("host:"), x))
    words = F.transform(F.split(F.lower(page_path), r"[^\p{L}\p{N}]+"), lambda x: F.concat(F.lit("path:"), x))
    return F.array_sort(F.array_distinct(F.filter(F.concat(labels, words), lambda x: ~x.rlike(r":\d*$"))))


def mined_rules(labelled: DataFrame, support: float = MIN_SUPPORT, confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Columns ``combination``, ``verdict``, ``confidence`` and ``support`` from
    ``labelled``, which has ``tokens`` and ``verdict``. A combination that holds
    a smaller one of the same verdict and no less confidence is left out."""
    verdict = F.concat(F.lit("verdict:"), "verdict")
    baskets = labelled.select(F.array_append("tokens", verdict).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets).associationRules
    rules = found.filter(F.col("consequent")[0].startswith("verdict:") & ~F.exists("antecedent", lambda x: x.startswith("verdict:"))).select(
        F.array_sort("antecedent").alias("combination"), F.substring(F.col("consequent")[0], 9, 100).alias("verdict"), "confidence", "support"
    )
    smaller = rules.select(F.col("combination").alias("part"), F.col("verdict").alias("same"), F.col("confidence").alias("sure"), F.col("combination")[0].alias("first"))
    spread = rules.withColumn("first", F.explode("combination"))
    implied = (
        spread.join(smaller, "first")
        .filter(
            (F.col("verdict") == F.col("same"))
            & (F.col("sure") >= F.col("confidence"))
            & (F.size("part") < F.size("combination"))
            & (F.size(F.array_except("part", "combination")) == 0)
        )
        .select("combination", "verdict")
    )
    return rules.join(implied.distinct(), ["combination", "verdict"], "left_anti")


def mined_verdicts(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """For each different ``tokens`` of ``token_sets`` that some rule fits, the
    ``mined`` verdict of the surest one; the larger support, then block, wins a tie."""
    numbered = rules.withColumn("rule", F.xxhash64("combination", "verdict"))
    index = numbered.select("rule", F.size("combination").alias("needed"), "verdict", "confidence", "support", F.explode("combination").alias("token"))
    met = token_sets.select("tokens").distinct().withColumn("token", F.explode("tokens")).join(index, "token")
    full = met.groupBy("tokens", "rule", "needed", "verdict", "confidence", "support").count().filter("count = needed")
    return full.groupBy("tokens").agg(F.max(F.struct("confidence", "support", "verdict"))["verdict"].alias("mined"))


def judged_pages(pages: DataFrame, url: str = "url", rules: dict[str, str] | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    Addresses that neither the list nor a mined combination covers are allowed,
    null and malformed ones included. Existing columns of these names are
    replaced; every row comes out once.
    """
    rules = LISTED if rules is None else rules
    parts = pages.withColumns({"host": host(F.col(url)), "path": path(F.col(url))})
    parts = parts.withColumn("rule", listed_rule(F.col("host"), F.col("path"), rules)).withColumn("tokens", tokens(F.col("host"), F.col("path")))
    by_list = F.coalesce(*(F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()), F.lit(None).cast("string"))
    open_sets = parts.filter("rule is null").select("tokens")
    mined = mined_verdicts(open_sets, mined_rules(parts.filter("rule is not null").select("tokens", by_list.alias("verdict"))))
    return parts.join(mined, "tokens", "left").withColumn("verdict", F.coalesce(by_list, "mined", F.lit("allow"))).drop("tokens", "mined")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts for every page of a corpus folder."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judged_pages(pages).select("page_id", "host", "path", "rule", "verdict")
