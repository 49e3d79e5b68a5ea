"""Date cells and calendar attributes as native Column expressions.

A register date cell is text. It is a date when, trimmed of white space, it
reads ``YYYY-MM-DD`` optionally followed by one space and ``HH:MM:SS``, and
names a real calendar day; the time of day is dropped. Everything else
(empty, words, bare years, 2001-02-30, month 13) is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of a cell.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

# Season by month, January to December. The register's rules leave June out of
# every named branch, so June falls to Winter; the intended rule counts it as
# Summer.
SEASONS_COMPAT = [
    "Winter", "Winter", "Spring", "Spring", "Spring", "Winter",
    "Summer", "Summer", "Autumn", "Autumn", "Autumn", "Winter",
]
SEASONS_CLEAN = [
    "Winter", "Winter", "Spring", "Spring", "Spring", "Summer",
    "Summer", "Summer", "Autumn", "Autumn", "Autumn", "Winter",
]


def strip_space(text: Column) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def is_blank(text: Column) -> Column:
    """Non-null text that is empty or only Unicode white space."""
    return text.isNotNull() & text.rlike(r"(?U)^\s*\z")


def date_cell(text: Column) -> Column:
    """Type a register date cell; anything that is not a real day is null."""
    trimmed = strip_space(text)
    return F.when(trimmed.rlike(_DATE_TEXT), F.try_to_date(F.substring(trimmed, 1, 10), "yyyy-MM-dd"))


def weekday(d: Column) -> Column:
    """Day of the week, Monday 1 to Sunday 7."""
    return (F.weekday(d) + 1).cast("int")


def season(d: Column, june_is_summer: bool = False) -> Column:
    names = SEASONS_CLEAN if june_is_summer else SEASONS_COMPAT
    # element_at with a null index does not give null here, so guard the date.
    return F.when(d.isNotNull(), F.element_at(F.array(*[F.lit(s) for s in names]), F.month(d)))


def date_attributes(d: Column, june_is_summer: bool = False) -> dict[str, Column]:
    """Weekday, ISO week, month, calendar year, weekend flag and both seasons.

    The year is the calendar year even where the ISO week belongs to the
    neighbouring year (1995-01-01 is week 52 of 1995); the four numbers still
    identify one day. A null date gives nulls throughout.
    """
    s = season(d, june_is_summer)
    return {
        "day": weekday(d),
        "week": F.weekofyear(d).cast("int"),
        "month": F.month(d).cast("int"),
        "year": F.year(d).cast("int"),
        "weekend": F.weekday(d) >= 5,
        "season_canada": s,
        "season_international": s,
    }
