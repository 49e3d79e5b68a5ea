"""Parsing free-text places into city, province, country and a Canada flag.

Two rule sets, both plain Column expressions evaluated over whole tables:

* ``compat`` reproduces the register's historical parser with its faults:
  single-space tokens matched exactly against the aliases (so multi-word
  aliases and ``ON,`` never match), ``in``/``and`` cut out of names as
  substrings, and every non-null place marked Canadian.
* ``clean`` is the evidently intended parser: whole-word, leftmost-longest
  alias matching, whole-word stop words, null for an empty city, and honest
  foreign places.

The alias rules come from a small, fixed rule table that is read once per job
and inlined as a literal map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .dates import strip_space

# Places that bypass parsing; the first rule that applies wins.
OVERRIDES = [
    ("North Saskatchewan River", "SK"),
    ("Quebec City", "QC"),
]

_NOT_WORD_BEFORE = r"(?<![\p{L}\p{N}])"
_NOT_WORD_AFTER = r"(?![\p{L}\p{N}])"


def alias_rules(aliases: DataFrame, later_rule_wins: bool = True) -> dict[str, str]:
    """The alias -> province map of a rule table.

    Where an alias repeats, the higher ``rule_order`` wins (the historical
    behaviour); with ``later_rule_wins=False`` the first rule wins.
    """
    rows = aliases.select("rule_order", "alias", "province").collect()
    ordered = sorted(rows, key=lambda r: r["rule_order"], reverse=not later_rule_wins)
    rules: dict[str, str] = {}
    for row in ordered:
        rules[row["alias"]] = row["province"]
    return rules


def _literal_map(rules: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])


def _squeeze(text: Column) -> Column:
    return strip_space(F.regexp_replace(text, " +", " "))


def _cut_first_place(text: Column) -> Column:
    """Text before the first comma, then before the first `` and ``."""
    return F.substring_index(F.substring_index(text, ",", 1), " and ", 1)


def _override(place: Column, otherwise_city: Column, otherwise_province: Column) -> tuple[Column, Column]:
    city, province = otherwise_city, otherwise_province
    for phrase, code in reversed(OVERRIDES):
        hit = place.contains(phrase)
        city = F.when(hit, F.lit(phrase)).otherwise(city)
        province = F.when(hit, F.lit(code)).otherwise(province)
    return city, province


def parse_place_compat(place: Column, rules: dict[str, str]) -> Column:
    """city, province, country, canada by the historical rules (a struct)."""
    lookup = _literal_map(rules)
    tokens = F.split(place, " ", -1)
    token = F.get(F.filter(tokens, lambda t: F.map_contains_key(lookup, t)), 0)
    province = F.element_at(lookup, token)
    city = _cut_first_place(F.replace(place, token, F.lit("")))
    city = F.replace(F.replace(city, F.lit("in"), F.lit("")), F.lit("and"), F.lit(""))
    city = _squeeze(city)
    city = F.when(token.isNull(), F.lit("")).otherwise(city)
    province = F.when(token.isNull(), F.lit("")).otherwise(province)
    city, province = _override(place, city, province)
    return F.when(
        place.isNotNull(),
        F.struct(
            city.alias("city"),
            province.alias("province"),
            F.lit("Canada").alias("country"),
            F.lit(True).alias("canada"),
        ),
    ).otherwise(
        F.struct(
            F.lit(None).cast("string").alias("city"),
            F.lit(None).cast("string").alias("province"),
            F.lit(None).cast("string").alias("country"),
            F.lit(None).cast("boolean").alias("canada"),
        )
    )


def _whole_word(text: str) -> str:
    return _NOT_WORD_BEFORE + r"\Q" + text + r"\E" + _NOT_WORD_AFTER


def parse_place_clean(place: Column, rules: dict[str, str]) -> Column:
    """city, province, country, canada by the intended rules (a struct)."""
    by_length = sorted(rules, key=lambda a: (-len(a), a))
    alternation = "|".join(r"\Q" + a + r"\E" for a in by_length)
    alias = F.regexp_extract(place, f"{_NOT_WORD_BEFORE}({alternation}){_NOT_WORD_AFTER}", 1)
    found = alias != ""
    lookup = _literal_map(rules)
    province = F.when(found, F.element_at(lookup, alias))

    removed = F.lit(None).cast("string")
    for a in by_length:
        removed = F.when(alias == a, F.regexp_replace(place, _whole_word(a), "")).otherwise(removed)
    stop_words = _NOT_WORD_BEFORE + "(in|and)" + _NOT_WORD_AFTER
    with_alias = _squeeze(F.regexp_replace(_cut_first_place(removed), stop_words, ""))
    without_alias = _squeeze(_cut_first_place(place))
    city = F.when(found, with_alias).otherwise(without_alias)
    city = F.when(city != "", city)

    canada = found | place.rlike(_whole_word("Canada"))
    for phrase, _ in OVERRIDES:
        canada = canada | place.contains(phrase)
    city, province = _override(place, city, province)
    return F.when(
        place.isNotNull(),
        F.struct(
            city.alias("city"),
            province.alias("province"),
            F.when(canada, F.lit("Canada")).otherwise(F.lit("Not Canada")).alias("country"),
            canada.alias("canada"),
        ),
    ).otherwise(
        F.struct(
            F.lit(None).cast("string").alias("city"),
            F.lit(None).cast("string").alias("province"),
            F.lit(None).cast("string").alias("country"),
            F.lit(None).cast("boolean").alias("canada"),
        )
    )


def place_cell(text: Column) -> Column:
    """Type a register place: a cell made only of digits once trimmed is a
    number cell, not a place, and becomes null."""
    return F.when(strip_space(text).rlike(r"^[0-9]+\z"), F.lit(None).cast("string")).otherwise(text)
