"""Merging spans of days that overlap, and counting what is in progress month by month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_overlapping(rows: DataFrame, keys: Sequence[str], start: str, end: str, sums: Sequence[str] = ()) -> DataFrame:
    """One row for each chain of spans that share days, within equal ``keys`` (null equal to null).

    Returns ``keys``, the chain's first ``start`` and last ``end`` day, ``events``
    (its rows) and the sums of ``sums``, which skip nulls. No ``end`` may lie
    before its ``start``.

    Rows of one key that start on one day overlap, so they are first added up by
    key and day, wherever they lie. A key then has at most one row for each day
    of the calendar, however many events it has, and those are put in order.
    """
    daily = rows.groupBy(*keys, start).agg(
        F.max(end).alias(end), F.count(F.lit(1)).alias("events"), *(F.sum(c).alias(c) for c in sums)
    )
    in_order = Window.partitionBy(*keys).orderBy(start)
    latest = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = daily.withColumn("_opens", F.when(latest.isNull() | (F.col(start) > latest), F.col(start)))
    chained = opens.withColumn("_first", F.max("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        chained.groupBy(*keys, "_first")
        .agg(F.max(end).alias(end), *(F.sum(c).alias(c) for c in ("events", *sums)))
        .select(*keys, F.col("_first").alias(start), end, "events", *sums)
    )


def monthly_balance(changes: DataFrame, key: str) -> DataFrame:
    """What was in progress, started and ended in every month that something covers, by ``key``.

    ``changes`` has one row for each ``key`` and ``month`` (a number that rises
    by one a month) in which any ``started`` or ``ended``; a null key is one too.
    Months without a change carry the balance on, so the work grows with the
    months, not with how long each event lasts.
    """
    in_order = Window.partitionBy(key).orderBy("month")
    running = changes.select(
        key, "month", "started", "ended",
        F.sum("started").over(in_order).alias("_begun"),
        F.sum("ended").over(in_order).alias("_over"),
        F.lead("month").over(in_order).alias("_next"),
    )
    carried = F.when(F.col("_begun") > F.col("_over"), F.col("_next") - 1).otherwise(F.col("month"))
    months = running.withColumn("_at", F.explode(F.sequence("month", carried)))
    changed = F.col("_at") == F.col("month")
    return months.select(
        key,
        F.col("_at").alias("month"),
        (F.col("_begun") - F.col("_over") + F.when(changed, F.col("ended")).otherwise(0)).alias("in_progress"),
        F.when(changed, F.col("started")).otherwise(0).alias("started"),
        F.when(changed, F.col("ended")).otherwise(0).alias("ended"),
    )
