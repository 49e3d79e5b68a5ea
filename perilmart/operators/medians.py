"""Exact medians of groups that may be larger than any task holds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .keys import dense_keys


def medians(df: DataFrame, groups: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """``groups`` (none null) with the median of the non-null ``value``: the mean of the middle two if their number is even.

    All values are put in order once, over many tasks, and numbered. A group's
    middle then lies at a known number, so no group is gathered in one task.
    """
    present = df.filter(F.col(value).isNotNull()).select(F.struct(*groups, F.col(value).cast("double").alias("_value")).alias("_at"))
    placed = dense_keys(present, "_at", "_number").select("_at.*", "_number")
    ends = placed.groupBy(*groups).agg(F.min("_number").alias("_first"), F.max("_number").alias("_last"))
    middle = (F.col("_first") + F.col("_last")) / 2
    inner = placed.join(ends, list(groups)).filter(F.col("_number").isin(F.floor(middle), F.ceil(middle)))
    return inner.groupBy(*groups).agg(F.avg("_value").alias(out))
