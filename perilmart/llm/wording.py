"""Column expressions over words and lines of a text.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. All functions stay inside Spark's own
expressions and treat a null text as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` reads it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def whole(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order, as an array."""
    return F.array_remove(F.split(whole(text), "[ \t-\r]+"), "")


def count_of(text: Column, characters: str) -> Column:
    """How many of the text's code points match the character class ``characters``."""
    return F.regexp_count(whole(text), F.lit(f"[{characters}]")).cast("long")


def count_lines(text: Column) -> Column:
    """Lines that hold a word."""
    return F.size(_lines(text)).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    return (F.size(_lines(text)) - F.size(F.array_distinct(_lines(text)))).cast("long")


def _lines(text: Column) -> Column:
    return F.filter(F.split(whole(text), "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")


def rows_where(df: DataFrame, condition: Column) -> DataFrame:
    """``df.filter(condition)`` for conditions on columns that are dear to compute.

    Spark moves a filter below the columns it reads by writing their
    expressions out inside it, and inside a lambda they would then run once for
    every element. A filter never moves below a column that is not
    deterministic, such as this row number.
    """
    numbered = df.withColumn("_row_number", F.monotonically_increasing_id())
    return numbered.filter((F.col("_row_number") >= 0) & condition).drop("_row_number")


def with_repeated_window_words(df: DataFrame, tokens: str, out: str, width: int = 3) -> DataFrame:
    """Add ``out``: words of array ``tokens`` covered by a window of ``width``
    words that the array holds more than once.

    Each window becomes one long: its 64-bit hash shifted left by as many bits
    as positions need, with its position in the low bits. Sorting the longs
    makes equal windows neighbours; the covered words follow from the gaps
    between the repeated windows' positions. Two different windows are confused
    only if the remaining bits of their hashes agree (49 bits for 20,000 words).
    """
    low, ranked, twice = f"_{out}_bits", f"_{out}_ranked", f"_{out}_twice"
    bits = F.col(low)
    starts = F.slice(tokens, 1, F.greatest(F.size(tokens) - (width - 1), F.lit(0)))

    def packed(word: Column, i: Column) -> Column:
        key = F.xxhash64(word, *(F.get(tokens, i + k) for k in range(1, width)))
        return F.call_function("shiftleft", key, bits).bitwiseOR(i.cast("long"))

    def equal_neighbours(x: Column, i: Column) -> Column:
        following = F.get(ranked, i + 1)
        return F.when(F.call_function("shiftright", x.bitwiseXOR(following), bits) == 0, F.array(x, following))

    at = lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1)
    gap = lambda p, i: F.least(F.lit(width).cast("long"), F.coalesce(F.get(twice, i + 1) - p, F.lit(width).cast("long")))
    return (
        df.withColumn(low, F.ceil(F.log2(F.size(tokens) + 1)).cast("int"))
        .withColumn(ranked, F.sort_array(F.transform(starts, packed)))
        .withColumn(twice, F.flatten(F.array_compact(F.transform(ranked, equal_neighbours))))
        .withColumn(twice, F.array_sort(F.array_distinct(F.transform(twice, at))))
        .withColumn(out, F.aggregate(F.transform(twice, gap), F.lit(0).cast("long"), lambda total, x: total + x))
        .drop(low, ranked, twice)
    )
