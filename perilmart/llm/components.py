"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilmart.session import shared_dir


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest reachable node) for
    every node of ``links``, a table of number pairs ``a`` and ``b``.

    Alternates two steps until nothing changes: every node hands the smallest
    node it knows to its larger neighbours, then to its smaller ones. The
    number of rounds grows with the logarithm of the longest chain. Minima are
    aggregated before the shuffle and joined back, so a node with very many
    links is never gathered in one task. Null and self links are ignored.
    """
    shared_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct().checkpoint()
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        handed = larger.join(least, "a")
        edges = (
            handed.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionAll(least.select("a", F.col("low").alias("b")))
            .filter("a > b")
            .distinct()
            .checkpoint()
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
