"""Star-join, roll-up and top-N operators over a :class:`Mart`.

Design notes for large marts:

* Joins are plain inner equi-joins; Spark's size check
  (``autoBroadcastJoinThreshold`` and its adaptive counterpart) decides
  between a broadcast-hash join and a shuffled join, so no dimension that grows
  with the fact is ever forced into a broadcast. Hot keys (one location or
  cost member can hold half of all facts) are split by adaptive skew-join
  handling when the join is shuffled.
* Only the columns a query names leave each scan, and filters on dimension
  attributes are applied to the dimension before the join, so Catalyst pushes
  them into the Parquet scan and the join builds a small side.
* Multi-level aggregates (roll-up, cube) first aggregate at the finest level,
  where partial aggregation collapses the fact before any shuffle, and only
  then expand the small per-group result into subtotal levels.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import Mart

DATE_ROLES = {"start": "start_date_key", "end": "end_date_key"}
DIMENSION_KEYS = {
    "location": ("location_key", "location_key"),
    "disaster": ("disaster_key", "disaster_key"),
    "summary": ("summary_key", "summary_key"),
    "costs": ("cost_key", "costs_key"),
}
#: Facts of one key that go to one task of a join whose rows are wide.
KEY_ROWS = 100_000


def date_role(mart: Mart, role: str, columns: Sequence[str] = ("year",), prefix: str | None = None) -> DataFrame:
    """One role of the date dimension, key renamed to the fact's column and
    attributes prefixed ``<role>_`` (or ``prefix``)."""
    prefix = f"{role}_" if prefix is None else prefix
    fact_key = DATE_ROLES[role]
    return mart.date.select(
        F.col("date_key").alias(fact_key), *[F.col(c).alias(f"{prefix}{c}") for c in columns]
    )


def join_members(facts: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Inner-join ``facts`` to dimensions that carry the fact column they are named by.

    One member can hold half of all facts. The facts of such a key are dealt over
    several parts by their ``event_key``, and the member is copied to each, so no
    task gets more than its share. The counts that this rests on are estimates:
    they decide where a fact is joined, not with what.
    """
    counts = facts.agg(*(F.expr(f"approx_top_k({key}, 1000, 10000)").alias(key) for key in dimensions)).first()
    for key, members in dimensions.items():
        parts = {r["item"]: -(-r["count"] // KEY_ROWS) for r in counts[key] or [] if r["item"] is not None and r["count"] > KEY_ROWS}
        if not parts:
            facts = facts.join(members, key, "inner")
            continue
        table = pa.table({key: list(parts), "_parts": list(parts.values())}, pa.schema([(key, pa.int64()), ("_parts", pa.int64())]))
        common, n = F.broadcast(facts.sparkSession.createDataFrame(table)), F.coalesce("_parts", F.lit(1))
        dealt = facts.join(common, key, "left").withColumn("_part", F.pmod(F.xxhash64("event_key"), n)).drop("_parts")
        copies = members.join(common, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), n - 1))).drop("_parts")
        facts = dealt.join(copies, [key, "_part"], "inner").drop("_part")
    return facts


def star(
    mart: Mart,
    fact_columns: Iterable[str] = (),
    dims: dict[str, DataFrame] | None = None,
    dates: dict[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Inner-join the fact to exactly the named dimensions.

    ``dims`` maps a dimension name (location, disaster, summary, costs) to an
    already filtered and projected dimension frame that still carries its key.
    ``dates`` maps a date role (start, end) to the date attributes it needs.
    Facts with a null or unmatched key drop out; repeated keys multiply.
    """
    dims = dims or {}
    dates = dates or {}
    needed = list(dict.fromkeys(fact_columns))
    for name in dims:
        needed.append(DIMENSION_KEYS[name][0])
    for role in dates:
        needed.append(DATE_ROLES[role])
    joined = mart.fact.select(*dict.fromkeys(needed))
    for name, dim in dims.items():
        fact_key, dim_key = DIMENSION_KEYS[name]
        if fact_key != dim_key:
            dim = dim.withColumnRenamed(dim_key, fact_key)
        joined = joined.join(dim, fact_key, "inner")
    for role, columns in dates.items():
        joined = joined.join(date_role(mart, role, columns), DATE_ROLES[role], "inner")
    return joined


def hierarchy_rollup(
    df: DataFrame,
    levels: Sequence[str],
    aggregates: dict[str, Column],
    reaggregate: dict[str, str],
) -> DataFrame:
    """Aggregate at every prefix of ``levels``, with a ``level`` column.

    ``aggregates`` are computed once at the finest level (name -> expression);
    ``reaggregate`` says how a coarser level combines them ("sum", "min",
    "max"). Level 0 is the grand total; columns below a row's level are null,
    so ``level`` tells a subtotal from a null member.
    """
    finest = df.groupBy(*levels).agg(*[expr.alias(name) for name, expr in aggregates.items()])
    combine = {"sum": F.sum, "min": F.min, "max": F.max}
    rolled = finest.rollup(*levels).agg(
        *[combine[reaggregate[name]](name).cast(finest.schema[name].dataType).alias(name) for name in aggregates],
        sum(F.grouping(c).cast("int") for c in levels).alias("_grouped"),
    )
    return rolled.select(
        (F.lit(len(levels)) - F.col("_grouped")).cast("int").alias("level"),
        *levels,
        *aggregates,
    )


def cross_tab(
    df: DataFrame,
    rows: str,
    columns: str,
    aggregates: dict[str, Column],
    reaggregate: dict[str, str],
) -> DataFrame:
    """All-subtotal cube over two attributes with explicit ``<attr>_all`` flags."""
    finest = df.groupBy(rows, columns).agg(*[expr.alias(name) for name, expr in aggregates.items()])
    combine = {"sum": F.sum, "min": F.min, "max": F.max}
    return finest.cube(rows, columns).agg(
        *[combine[reaggregate[name]](name).cast(finest.schema[name].dataType).alias(name) for name in aggregates],
        (F.grouping(rows) == 1).alias(f"{rows}_all"),
        (F.grouping(columns) == 1).alias(f"{columns}_all"),
    ).select(rows, columns, f"{rows}_all", f"{columns}_all", *aggregates)


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows of a total order; planned as a bounded top-k
    (``TakeOrderedAndProject``), never a full global sort."""
    return df.orderBy(*order).limit(n)


def top_n_per_group(
    df: DataFrame, group: str, order: Sequence[Column], n: int, rank_name: str = "rank"
) -> DataFrame:
    """Rows ranked 1..n within each group (``row_number`` over the group)."""
    window = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(window)).filter(F.col(rank_name) <= n)


def decimal_mean(column: str) -> Column:
    """Mean of the non-null values of a decimal column, as a double.

    The exact decimal sum is divided by the count, so zeros count and nulls
    do not; an empty group gives null.
    """
    return F.try_divide(F.sum(column).cast("double"), F.count(column).cast("double"))
