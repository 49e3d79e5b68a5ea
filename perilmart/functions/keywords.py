"""Keyword extraction from comments, as array expressions over whole tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITE_SPACE_RUN = r"(?U)\s+"


def words(text: Column) -> Column:
    """Tokens between runs of Unicode white space, empties dropped."""
    return F.filter(F.split(text, _WHITE_SPACE_RUN, -1), lambda w: w != "")


def _three(text: Column, chosen: Column, enough: Column) -> list[Column]:
    out = []
    for i in range(3):
        value = F.when(enough, F.get(chosen, i)).otherwise(F.lit(""))
        out.append(F.when(text.isNotNull(), F.coalesce(value, F.lit(""))).alias(f"keyword{i + 1}"))
    return out


def longest_keywords(text: Column) -> list[Column]:
    """The three longest distinct words, longest first, ties to the earlier word.

    Words are compared exactly (case and punctuation count). Fewer than three
    distinct words give three empty strings; a null text gives nulls.
    """
    distinct = F.array_distinct(words(text))
    ranked = F.array_sort(
        F.transform(distinct, lambda w, i: F.struct((-F.length(w)).alias("l"), i.alias("p"), w.alias("w")))
    )
    chosen = F.transform(ranked, lambda r: r["w"])
    return _three(text, chosen, F.size(distinct) >= 3)


def leading_keywords(text: Column) -> list[Column]:
    """The first three words, unchanged; missing positions are empty strings."""
    return _three(text, words(text), F.lit(True))


def strip_apostrophes(text: Column) -> Column:
    """Remove every ASCII apostrophe; typographic ones stay."""
    return F.translate(text, "'", "")
