"""Known answers for the per-row derivations: places, dates, keywords, payments."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from perilmart.functions.dates import date_attributes, date_cell
from perilmart.functions.keywords import leading_keywords, longest_keywords, strip_apostrophes
from perilmart.functions.money import add_present
from perilmart.functions.places import parse_place_clean, parse_place_compat, place_cell

# The alias rule table, in rule order: codes, NT's later full name, single
# words, then multi-word names.
ALIASES = [
    ("AB", "AB"), ("BC", "BC"), ("MB", "MB"), ("NB", "NB"), ("NL", "NL"), ("NS", "NS"), ("NT", "NT"),
    ("NU", "NU"), ("ON", "ON"), ("PE", "PE"), ("QC", "QC"), ("SK", "SK"), ("YT", "YT"),
    ("NT", "Northwest Territories"), ("Alberta", "AB"), ("Manitoba", "MB"), ("Nunavut", "NU"),
    ("Ontario", "ON"), ("PEI", "PE"), ("Quebec", "QC"), ("Saskatchewan", "SK"), ("Yukon", "YT"),
    ("British Columbia", "BC"), ("New Brunswick", "NB"), ("Newfoundland and Labrador", "NL"),
    ("Nova Scotia", "NS"), ("Prince Edward Island", "PE"),
]


def rules(later_wins: bool) -> dict[str, str]:
    out: dict[str, str] = {}
    for alias, province in (ALIASES if later_wins else list(reversed(ALIASES))):
        out[alias] = province
    return out


PLACES = [
    # (input, compat city, compat province, clean city, clean province, clean country)
    ("Ottawa ON", "Ottawa", "ON", "Ottawa", "ON", "Canada"),
    ("Winnipeg MB", "Wnipeg", "MB", "Winnipeg", "MB", "Canada"),
    ("Grand Forks BC", "Gr Forks", "BC", "Grand Forks", "BC", "Canada"),
    ("Yellowknife NT", "Yellowknife", "Northwest Territories", "Yellowknife", "NT", "Canada"),
    ("Nova Scotia", "", "", None, "NS", "Canada"),
    ("Yukon to Ontario", "to Ontario", "YT", "to Ontario", "YT", "Canada"),
    ("Ontario, Quebec and New Brunswick", "Ontario", "QC", None, "ON", "Canada"),
    ("St. John's NL", "St. John's", "NL", "St. John's", "NL", "Canada"),
    ("Saskatchewan", "", "SK", None, "SK", "Canada"),
    ("Calgary and Banff AB", "Calgary", "AB", "Calgary", "AB", "Canada"),
    ("Quebec City QC", "Quebec City", "QC", "Quebec City", "QC", "Canada"),
    ("North Saskatchewan River AB", "North Saskatchewan River", "SK", "North Saskatchewan River", "SK", "Canada"),
    ("Paris, France", "", "", "Paris", None, "Not Canada"),
]


@pytest.mark.parametrize("place,ccity,cprov,kcity,kprov,kcountry", PLACES)
def test_place_rules(spark, place, ccity, cprov, kcity, kprov, kcountry):
    df = spark.createDataFrame([(place,)], "place string")
    compat = df.select(parse_place_compat(F.col("place"), rules(True)).alias("p")).first()["p"]
    clean = df.select(parse_place_clean(F.col("place"), rules(False)).alias("p")).first()["p"]
    assert (compat["city"], compat["province"], compat["country"], compat["canada"]) == (ccity, cprov, "Canada", True)
    assert (clean["city"], clean["province"], clean["country"]) == (kcity, kprov, kcountry)
    assert clean["canada"] == (kcountry == "Canada")


def test_null_and_numeric_places(spark):
    df = spark.createDataFrame([(None,), (" 12345 ",), ("Port Halden NS",)], "place string")
    typed = df.select(place_cell(F.col("place")).alias("place"))
    assert [r[0] for r in typed.collect()] == [None, None, "Port Halden NS"]
    parsed = df.select(parse_place_compat(F.col("place"), rules(True)).alias("p")).first()["p"]
    assert tuple(parsed) == (None, None, None, None)


DATES = [
    ("2008-06-13", 5, 24, 6, 2008, False, "Winter", "Summer"),
    ("1996-11-09", 6, 45, 11, 1996, True, "Autumn", "Autumn"),
    ("1924-01-01", 2, 1, 1, 1924, False, "Winter", "Winter"),
    ("2007-05-27", 7, 21, 5, 2007, True, "Spring", "Spring"),
    ("1987-07-14", 2, 29, 7, 1987, False, "Summer", "Summer"),
    ("1920-12-31", 5, 53, 12, 1920, False, "Winter", "Winter"),
    ("1995-01-01", 7, 52, 1, 1995, True, "Winter", "Winter"),
]


@pytest.mark.parametrize("text,day,week,month,year,weekend,compat,clean", DATES)
def test_date_parts(spark, text, day, week, month, year, weekend, compat, clean):
    df = spark.createDataFrame([(f" {text} 00:00:00\t",)], "s string").select(date_cell(F.col("s")).alias("d"))
    a = date_attributes(F.col("d"))
    b = date_attributes(F.col("d"), june_is_summer=True)
    row = df.select(*[v.alias(k) for k, v in a.items()], b["season_canada"].alias("clean")).first()
    assert (row["day"], row["week"], row["month"], row["year"], row["weekend"]) == (day, week, month, year, weekend)
    assert row["season_canada"] == row["season_international"] == compat
    assert row["clean"] == clean


def test_date_cells_reject_non_dates(spark):
    # Made-up cells: the kinds of damage a typed-in date column shows.
    cells = ["", "   ", "unknown", "n/a", "1995", "2001-02-30", "2001-13-01", "2004-5-03", "2004-05-03T10:00:00", None]
    df = spark.createDataFrame([(c,) for c in cells], "s string")
    assert [r[0] for r in df.select(date_cell(F.col("s"))).collect()] == [None] * len(cells)
    good = spark.createDataFrame([("2000-02-29",), (" 2004-05-03 23:59:59 ",)], "s string")
    assert [r[0] for r in good.select(date_cell(F.col("s"))).collect()] == [dt.date(2000, 2, 29), dt.date(2004, 5, 3)]


KEYWORDS = [
    ("Heavy rain flooded the town, flooded roads.", ("flooded", "roads.", "Heavy")),
    ("aa bb cc dd", ("aa", "bb", "cc")),
    ("The river's banks collapsed overnight", ("collapsed", "overnight", "river's")),
    ("fire fire smoke", ("", "", "")),
    ("", ("", "", "")),
    ("  tab\tseparated words  here ", ("separated", "words", "here")),
    (None, (None, None, None)),
]


@pytest.mark.parametrize("text,expected", KEYWORDS)
def test_longest_keywords(spark, text, expected):
    df = spark.createDataFrame([(text,)], "c string")
    assert tuple(df.select(*longest_keywords(F.col("c"))).first()) == expected


def test_leading_keywords_and_apostrophes(spark):
    df = spark.createDataFrame([("one two",), ("a a b c",), (None,), ("It's Bob’s",)], "c string")
    got = [tuple(r) for r in df.select(*leading_keywords(F.col("c"))).collect()]
    assert got == [("one", "two", ""), ("a", "a", "b"), (None, None, None), ("It's", "Bob’s", "")]
    stripped = [r[0] for r in df.select(strip_apostrophes(F.col("c"))).collect()]
    assert stripped[3] == "Its Bob’s"


def test_add_present(spark):
    pairs = [(None, None, None), ("1", None, "1"), (None, "2", "2"), ("1", "2", "3"), ("0", None, "0")]
    df = spark.createDataFrame(
        [(None if a is None else Decimal(a), None if b is None else Decimal(b)) for a, b, _ in pairs],
        "a decimal(18,2), b decimal(18,2)",
    )
    got = [r[0] for r in df.select(add_present(F.col("a"), F.col("b"))).collect()]
    assert got == [None if e is None else Decimal(e) for _, _, e in pairs]
