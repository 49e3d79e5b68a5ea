"""The denormalised event table and the mining feature table, with imputation
and range scaling.

Fill values and ranges are global statistics: one aggregate computes every
numeric mean, minimum and maximum, and nominal modes come from a
value-count aggregate per attribute (count first, then pick), never from
per-group hash maps of values. Only those 30 scalars reach the driver; they
are applied to the rows as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.dates import date_attributes
from ..functions.money import add_present
from ..functions.places import parse_place_compat
from ..operators.star import date_role, join_members
from ..sources.tables import Mart

NUMERIC = S.NUMERIC_FEATURES
NOMINAL = S.NOMINAL_FEATURES
DATE_PARTS = ["day", "week", "month", "year", "weekend", "season_canada"]


def denormalize(mart: Mart) -> DataFrame:
    """Every fact joined to both dates, costs, disaster, location and summary,
    keeping every column (date columns prefixed ``sd_`` and ``ed_``)."""
    date_cols = [c for c in mart.date.columns if c != "date_key"]
    start = mart.date.select(
        F.col("date_key").alias("start_date_key"),
        F.col("date_key").alias("sd_date_key"),
        *[F.col(c).alias(f"sd_{c}") for c in date_cols],
    )
    end = mart.date.select(
        F.col("date_key").alias("end_date_key"),
        F.col("date_key").alias("ed_date_key"),
        *[F.col(c).alias(f"ed_{c}") for c in date_cols],
    )
    costs = mart.costs.select(F.col("costs_key").alias("cost_key"), *mart.costs.columns)
    joined = join_members(mart.fact, {
        "start_date_key": start, "end_date_key": end, "cost_key": costs,
        "disaster_key": mart.disaster, "location_key": mart.location, "summary_key": mart.summary,
    })
    columns = (
        mart.fact.columns
        + ["sd_date_key"] + [f"sd_{c}" for c in date_cols]
        + ["ed_date_key"] + [f"ed_{c}" for c in date_cols]
        + mart.costs.columns
        + [c for c in mart.disaster.columns if c != "disaster_key"]
        + [c for c in mart.location.columns if c != "location_key"]
        + [c for c in mart.summary.columns if c != "summary_key"]
    )
    return joined.select(*columns)


def feature_table(mart: Mart) -> DataFrame:
    """The 31-attribute mining table with ``event_key`` as a row id."""
    start = date_role(mart, "start", DATE_PARTS, prefix="start_")
    end = date_role(mart, "end", DATE_PARTS, prefix="end_")
    costs = mart.costs.select(F.col("costs_key").alias("cost_key"), *S.COST_COLUMNS)
    disaster = mart.disaster.select(
        "disaster_key", "disaster_type", "disaster_subgroup", "disaster_group", "disaster_category",
        "magnitude", "utility_people_affected",
    )
    location = mart.location.select("location_key", "city", "province", "country", "canada")
    summary = mart.summary.select("summary_key", "summary")
    dimensions = {
        "start_date_key": start, "end_date_key": end, "cost_key": costs,
        "disaster_key": disaster, "location_key": location, "summary_key": summary,
    }
    joined = join_members(mart.fact.select("event_key", *dimensions, *S.MEASURE_COLUMNS), dimensions)
    return joined.select(
        "event_key", *S.MEASURE_COLUMNS, *S.COST_COLUMNS,
        *[f"start_{c}" for c in DATE_PARTS], *[f"end_{c}" for c in DATE_PARTS],
        "disaster_type", "disaster_subgroup", "disaster_group", "disaster_category",
        "magnitude", "utility_people_affected", "city", "province", "country", "canada", "summary",
    )


def mining_rows(features: DataFrame, extra_nominal: tuple[str, ...] = ()) -> DataFrame:
    """Feature rows with numerics as double and nominals as text
    (booleans ``true``/``false``)."""
    return features.select(
        "event_key",
        *[F.col(c).cast("double").alias(c) for c in NUMERIC],
        *[F.col(c).cast("string").alias(c) for c in (*NOMINAL, *extra_nominal)],
    )


def register_features(clean: DataFrame, rules: dict[str, str]) -> DataFrame:
    """The attributes of :func:`feature_table` but ``summary`` for register rows
    that no mart holds; ``event_key`` is the row's number."""
    place = parse_place_compat(F.col("place"), rules)
    dates = {role: date_attributes(F.col(f"{role}_date")) for role in ("start", "end")}
    payments = add_present(F.col("provincial_dfaa_payments"), F.col("provincial_department_payments"))
    return clean.select(
        F.col("source_row_id").alias("event_key"), *S.MEASURE_COLUMNS,
        "estimated_total_cost", "normalized_total_cost", "federal_payments", payments.alias("provincial_payments"), "insurance_payments",
        *(parts[c].alias(f"{role}_{c}") for role, parts in dates.items() for c in DATE_PARTS),
        *(F.col(f"event_{level}").alias(f"disaster_{level}") for level in ("type", "subgroup", "group", "category")),
        "magnitude", "utility_people_affected",
        *(place[c].alias(c) for c in ("city", "province", "country", "canada")),
    )


def modes(df: DataFrame, columns: list[str]) -> dict[str, str | None]:
    """Most frequent non-null value of each column, ties to the smallest.

    Values are counted per (attribute, value) with a partial aggregate and the
    winner is picked per attribute; only one value per column is collected.
    """
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("a"), F.col(c).alias("v")) for c in columns])).alias("x")
    ).select("x.a", "x.v")
    counts = long.filter(F.col("v").isNotNull()).groupBy("a", "v").agg(F.count(F.lit(1)).alias("n"))
    picked = counts.groupBy("a").agg(F.min_by("v", F.struct((-F.col("n")).alias("n"), F.col("v"))).alias("v"))
    found = {r["a"]: r["v"] for r in picked.collect()}
    return {c: found.get(c) for c in columns}


@dataclass(frozen=True)
class Preparation:
    """Fill values and ranges learned from the training rows."""

    means: dict[str, float | None]
    modes: dict[str, str | None]
    mins: dict[str, float | None]
    maxs: dict[str, float | None]
    nominal: tuple[str, ...]

    def impute(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            "event_key",
            *[self._fill(c, self.means[c]) for c in NUMERIC],
            *[self._fill(c, self.modes[c]) for c in self.nominal],
        )

    def scale(self, imputed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Numerics to [0, 1] by the learned range; ``keep`` columns pass through."""
        scaled = []
        for c in NUMERIC:
            lo, hi = self.mins[c], self.maxs[c]
            if lo is None:
                scaled.append(F.col(c).alias(c))
            elif hi == lo:
                scaled.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(c))
            else:
                scaled.append(((F.col(c) - F.lit(lo)) / F.lit(hi - lo)).alias(c))
        return imputed.select("event_key", *keep, *scaled, *self.nominal)

    @staticmethod
    def _fill(column: str, value) -> Column:
        if value is None:
            return F.col(column)
        return F.coalesce(F.col(column), F.lit(value)).alias(column)


def learn_preparation(rows: DataFrame, nominal: tuple[str, ...] = tuple(NOMINAL)) -> Preparation:
    """Means and modes of the raw rows, then ranges of the imputed rows.

    Imputing with the mean never moves a column's minimum or maximum, so both
    come from the same single aggregate as the means. Sums are exact decimals,
    so the means do not depend on how the rows are partitioned.
    """
    aggs = []
    for c in NUMERIC:
        total = F.sum(F.col(c).cast("decimal(38,10)")).cast("double")
        aggs += [F.try_divide(total, F.count(c)).alias(f"avg_{c}"), F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    stats = rows.agg(*aggs).first()
    return Preparation(
        means={c: stats[f"avg_{c}"] for c in NUMERIC},
        modes=modes(rows, list(nominal)),
        mins={c: stats[f"min_{c}"] for c in NUMERIC},
        maxs={c: stats[f"max_{c}"] for c in NUMERIC},
        nominal=tuple(nominal),
    )
