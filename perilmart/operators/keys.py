"""Surrogate keys and first-match lookups.

Dense keys in order of first appearance are the one place where a star load
depends on row order. A global ``row_number()`` would send every row through
one task, so :func:`dense_keys` sorts the rows into ranges, writes each range
with the place of its rows in it, and adds the number of rows in the ranges
before. Only one count per range reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import written


def first_appearance(df: DataFrame, columns: Sequence[str], ordinal: str) -> DataFrame:
    """Distinct ``columns`` tuples (null equal to null) with the smallest ordinal
    at which each appears, computed by a partial + final aggregate."""
    return df.groupBy(*columns).agg(F.min(ordinal).alias(ordinal))


def dense_keys(df: DataFrame, ordinal: str, key: str, first: int = 0, ranges: int | None = None) -> DataFrame:
    """Add ``key`` = ``first``, ``first`` + 1, ... in ascending order of the unique ``ordinal``.

    The rows are written once, in ``ranges`` files (by default as many as their
    size calls for). The keys do not depend on where the ranges are cut.
    """
    ordered = df.repartitionByRange(*([ranges] if ranges else []), ordinal).sortWithinPartitions(ordinal)
    # The upper bits of this id are the range, the lower 33 the place in it.
    rows = written(ordered.withColumn("_place", F.monotonically_increasing_id()), "keyed")
    counts = sorted(rows.groupBy(F.shiftright("_place", 33).alias("range")).count().collect())
    starts = accumulate((n for _, n in counts), initial=first)
    offsets = pa.table({"_range": [r for r, _ in counts], "_start": list(starts)[: len(counts)]}, pa.schema([("_range", pa.int64()), ("_start", pa.int64())]))
    place = F.col("_place").bitwiseAND((1 << 33) - 1)
    return (
        rows.join(F.broadcast(df.sparkSession.createDataFrame(offsets)), F.shiftright("_place", 33) == F.col("_range"))
        .withColumn(key, F.col("_start") + place)
        .drop("_place", "_range", "_start")
    )


def lowest_key_per(dim: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """One row per lookup tuple with the lowest key holding it, so a lookup
    join can never multiply its input."""
    return dim.groupBy(*columns).agg(F.min(key).alias(key))


def lookup_lowest_key(
    rows: DataFrame,
    dim: DataFrame,
    pairs: Sequence[tuple[str, str]],
    key: str,
    null_safe: bool = False,
    out: str | None = None,
) -> DataFrame:
    """Left-join ``rows`` to the lowest ``key`` of ``dim`` whose columns equal
    the row's (``pairs`` of (row column, dim column)).

    With ``null_safe`` a null matches a null; otherwise a null never matches.
    The dimension is reduced to one row per tuple first. The join strategy is
    Spark's: a broadcast when the reduced dimension is under the size
    threshold, otherwise a shuffled join whose hot keys adaptive execution
    splits.
    """
    out = out or key
    dim_cols = [d for _, d in pairs]
    aliases = {d: f"_lk_{i}" for i, d in enumerate(dim_cols)}
    reduced = lowest_key_per(dim, dim_cols, key).select(
        *[F.col(d).alias(a) for d, a in aliases.items()], F.col(key).alias(out)
    )
    cond = None
    for r, d in pairs:
        left, right = F.col(r), F.col(aliases[d])
        term = left.eqNullSafe(right) if null_safe else left == right
        cond = term if cond is None else cond & term
    return rows.join(reduced, cond, "left").drop(*aliases.values())


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows out evenly over the session's shuffle partitions, so that
    work on each row does not depend on how the input was split into files."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def spread_scan(scan: DataFrame) -> DataFrame:
    """A table scan with at least as many partitions as a shuffle has: as it is
    if its files are already cut that finely, or else dealt out."""
    wanted = int(scan.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return scan if scan.rdd.getNumPartitions() >= wanted else scan.repartition(wanted)
