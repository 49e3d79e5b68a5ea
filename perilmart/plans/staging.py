"""Staging the event register into the star.

The load is set-based: every clean register row is prepared once (place,
calendar, keyword and payment attributes as Column expressions), each
dimension is a grouping of the prepared rows keyed in order of first
appearance, and the fact resolves its keys with left joins against
dimensions reduced to one row per lookup tuple. No register row passes
through the driver.

Lookups reproduce the register loader's documented behaviour: the first
(lowest-key) match wins, a null or failed lookup gives a null key without
dropping the row, text containing an ASCII apostrophe never resolves, and
only the cost lookup matches missing amounts to missing amounts (ignoring
provincial payments).
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.dates import date_attributes
from ..functions.keywords import longest_keywords, strip_apostrophes
from ..functions.money import add_present
from ..functions.places import alias_rules, parse_place_compat
from ..operators.audit import foreign_key_violations, primary_key_violations
from ..operators.keys import dense_keys, first_appearance, lookup_lowest_key, spread
from ..session import job_dir, shared_dir, written
from ..sources.tables import MART_TABLES, Mart, load_mart, province_aliases, raw_register
from .register import clean_register, split_register

T = TypeVar("T")

DATE_TUPLE = ["day", "week", "month", "year"]
LOCATION_TUPLE = ["city", "province", "country", "canada"]
DISASTER_TUPLE = [
    "disaster_type",
    "disaster_subgroup",
    "disaster_group",
    "disaster_category",
    "magnitude",
    "utility_people_affected",
]
COST_LOOKUP = ["estimated_total_cost", "normalized_total_cost", "federal_payments", "insurance_payments"]
ROLE_SHIFT = 1 << 62  # stacked order: every start date before every end date


def _date_prefixed(d: Column, prefix: str) -> list[Column]:
    return [v.alias(f"{prefix}{k}") for k, v in date_attributes(d).items() if k in DATE_TUPLE]


def prepare(clean: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Every attribute the star needs, derived once per clean register row."""
    place = parse_place_compat(F.col("place"), rules)
    return clean.select(
        "source_row_id",
        F.col("event_type").alias("disaster_type"),
        F.col("event_subgroup").alias("disaster_subgroup"),
        F.col("event_group").alias("disaster_group"),
        F.col("event_category").alias("disaster_category"),
        "magnitude",
        "utility_people_affected",
        place["city"].alias("city"),
        place["province"].alias("province"),
        place["country"].alias("country"),
        place["canada"].alias("canada"),
        "start_date",
        "end_date",
        *_date_prefixed(F.col("start_date"), "start_"),
        *_date_prefixed(F.col("end_date"), "end_"),
        "comments",
        strip_apostrophes(F.col("comments")).alias("summary"),
        *longest_keywords(F.col("comments")),
        "estimated_total_cost",
        "normalized_total_cost",
        "federal_payments",
        add_present(F.col("provincial_dfaa_payments"), F.col("provincial_department_payments"))
        .cast(S.MONEY)
        .alias("provincial_payments"),
        "insurance_payments",
        *S.MEASURE_COLUMNS,
    )


def build_dim_location(prepared: DataFrame) -> DataFrame:
    members = first_appearance(prepared, LOCATION_TUPLE, "source_row_id")
    return dense_keys(members, "source_row_id", "location_key").select("location_key", *LOCATION_TUPLE)


def date_members(prepared: DataFrame) -> DataFrame:
    """Dates of both roles, stacked start-then-end, with ``ord``, the place of their first appearance.

    Distinct dates are bounded by the calendar, so the stacked rows collapse
    to a few tens of thousands in the first (partial) aggregate.
    """
    stacked = prepared.select(
        F.inline(
            F.array(
                F.struct(F.col("source_row_id").alias("ord"), F.col("start_date").alias("d")),
                F.struct((F.col("source_row_id") + F.lit(ROLE_SHIFT)).alias("ord"), F.col("end_date").alias("d")),
            )
        )
    )
    per_date = stacked.groupBy("d").agg(F.min("ord").alias("ord"))
    tuples = per_date.select("ord", *[v.alias(k) for k, v in date_attributes(F.col("d")).items()])
    return first_appearance(tuples, S.DATE_ATTRIBUTES, "ord")


def build_dim_date(prepared: DataFrame) -> DataFrame:
    return dense_keys(date_members(prepared), "ord", "date_key").select("date_key", *S.DATE_ATTRIBUTES)


def build_dim_disaster(prepared: DataFrame) -> DataFrame:
    members = first_appearance(prepared, DISASTER_TUPLE, "source_row_id")
    return dense_keys(members, "source_row_id", "disaster_key").select("disaster_key", *DISASTER_TUPLE)


def build_dim_summary(prepared: DataFrame) -> DataFrame:
    rows = prepared.select("source_row_id", "summary", "keyword1", "keyword2", "keyword3")
    return dense_keys(rows, "source_row_id", "summary_key").select(
        "summary_key", "summary", "keyword1", "keyword2", "keyword3"
    )


def build_dim_costs(prepared: DataFrame) -> DataFrame:
    members = first_appearance(prepared, S.COST_COLUMNS, "source_row_id")
    return dense_keys(members, "source_row_id", "costs_key").select("costs_key", *S.COST_COLUMNS)


def placeholder_dimension(spark: SparkSession, key: str) -> DataFrame:
    """The one-member dimension (0, '') that every fact points at."""
    return spark.range(1).select(F.lit(0).cast("long").alias(key), F.lit("").alias("description"))


def _apostrophe_free(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~F.coalesce(F.col(c).contains("'"), F.lit(False))
    return cond


def resolve_dates(prepared: DataFrame, dim_date: DataFrame) -> DataFrame:
    """start_date_key and end_date_key: the lowest key with the same weekday,
    ISO week, month and calendar year; a null date never resolves."""
    out = prepared
    for role in ("start", "end"):
        out = lookup_lowest_key(
            out, dim_date, [(f"{role}_{c}", c) for c in DATE_TUPLE], "date_key", out=f"{role}_date_key"
        )
    return out


def resolve_location(prepared: DataFrame, dim_location: DataFrame) -> DataFrame:
    """The lowest location key with equal city, province and country; text with
    an apostrophe never resolves."""
    guarded = prepared.withColumn("_loc_ok", _apostrophe_free("city", "province", "country"))
    guarded = guarded.select(
        *[c for c in guarded.columns if c not in ("_loc_ok",)],
        *[F.when(F.col("_loc_ok"), F.col(c)).alias(f"_loc_{c}") for c in ("city", "province", "country")],
    )
    out = lookup_lowest_key(
        guarded,
        dim_location,
        [("_loc_city", "city"), ("_loc_province", "province"), ("_loc_country", "country")],
        "location_key",
    )
    return out.drop("_loc_city", "_loc_province", "_loc_country")


def resolve_disaster(prepared: DataFrame, dim_disaster: DataFrame) -> DataFrame:
    """The first member of the row's taxonomy path; magnitude and impact are
    ignored. Null when any level is null or has an apostrophe."""
    path = ["disaster_type", "disaster_subgroup", "disaster_group", "disaster_category"]
    ok = _apostrophe_free(*path)
    guarded = prepared.select("*", *[F.when(ok, F.col(c)).alias(f"_dis_{c}") for c in path])
    out = lookup_lowest_key(guarded, dim_disaster, [(f"_dis_{c}", c) for c in path], "disaster_key")
    return out.drop(*[f"_dis_{c}" for c in path])


def resolve_summary(prepared: DataFrame, dim_summary: DataFrame) -> DataFrame:
    """The lowest summary key whose apostrophe-free text equals the raw comment.

    Both sides are matched on the SHA-256 digest of the text, so the shuffle
    carries 32 bytes per row instead of the comment itself.
    """
    digest = F.when(
        F.col("comments").isNotNull() & ~F.col("comments").contains("'"), F.unhex(F.sha2(F.col("comments"), 256))
    )
    rows = prepared.withColumn("_sum_digest", digest)
    dim = dim_summary.select("summary_key", F.unhex(F.sha2(F.col("summary"), 256)).alias("_digest"))
    return lookup_lowest_key(rows, dim, [("_sum_digest", "_digest")], "summary_key").drop("_sum_digest")


def resolve_costs(prepared: DataFrame, dim_costs: DataFrame) -> DataFrame:
    """The lowest cost key with the same four amounts, null matching null;
    provincial payments are ignored."""
    return lookup_lowest_key(
        prepared, dim_costs, [(c, c) for c in COST_LOOKUP], "costs_key", null_safe=True, out="cost_key"
    )


def build_fact(prepared: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One fact row per prepared row: six resolved keys, two placeholder keys
    and three measures; ``event_key`` is the register row."""
    # The summary comes first, so no later join carries the comments.
    out = resolve_summary(prepared, dims["summary"]).drop("comments", "summary")
    out = resolve_dates(out, dims["date"])
    out = resolve_location(out, dims["location"])
    out = resolve_disaster(out, dims["disaster"])
    out = resolve_costs(out, dims["costs"])
    return out.select(
        F.col("source_row_id").alias("event_key"),
        "start_date_key",
        "end_date_key",
        "location_key",
        "disaster_key",
        "summary_key",
        "cost_key",
        F.lit(0).cast("long").alias("pop_stats_key"),
        F.lit(0).cast("long").alias("weather_key"),
        *S.MEASURE_COLUMNS,
    )


def side_by_side(jobs: dict[str, Callable[[], T]]) -> dict[str, T]:
    """The results of jobs that do not need each other, run at the same time."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        running = {name: pool.submit(job) for name, job in jobs.items()}
        return {name: job.result() for name, job in running.items()}


def build_dimensions(spark: SparkSession, prepared: DataFrame) -> dict[str, DataFrame]:
    builders = {
        "date": build_dim_date,
        "location": build_dim_location,
        "disaster": build_dim_disaster,
        "summary": build_dim_summary,
        "costs": build_dim_costs,
    }
    return {
        **side_by_side({name: lambda build=build: build(prepared) for name, build in builders.items()}),
        "population_statistics": placeholder_dimension(spark, "pop_stats_key"),
        "weather_info": placeholder_dimension(spark, "weather_key"),
    }


# The written mart: file names of the eight tables, dimensions first.
MART_FILES = {
    "date": "date",
    "location": "location",
    "disaster": "disaster",
    "summary": "summary",
    "costs": "costs",
    "population": "population_statistics",
    "weather": "weather_info",
    "fact": "fact_table",
}


class LoadInterrupted(RuntimeError):
    """Raised by a load told to stop part way (used to exercise restarts)."""


@dataclass
class LoadResult:
    out_dir: str
    counts: dict[str, int]
    #: Stopped loads that this one replaces.
    unfinished: int = 0


def _prepared_from_register(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, dict[str, str]]:
    raw = raw_register(spark, root)
    rules = alias_rules(province_aliases(spark, root), later_rule_wins=True)
    return prepare(clean_register(spread(raw)), rules), split_register(raw)[1], rules


def written_mart(spark: SparkSession, *folders: str) -> Mart:
    """The mart of a load's folder and those of batches appended to it, which lack the placeholder tables."""
    appended = {attr: folders[:1] if attr in ("population", "weather") else folders for attr in MART_FILES}
    paths = {attr: [os.path.join(folder, MART_FILES[attr]) for folder in where] for attr, where in appended.items()}
    return Mart(**{attr: spark.read.schema(MART_TABLES[attr][1]).parquet(*where) for attr, where in paths.items()})


def _audit(mart: Mart) -> None:
    audit_pk = primary_key_violations(mart.dimensions())
    audit_fk = foreign_key_violations(mart.fact, mart.dimensions())
    if audit_pk.limit(1).count() or audit_fk.limit(1).count():
        raise RuntimeError("staged mart failed its key audits")


def stage_mart_to(spark: SparkSession, root: str, out_dir: str, stop_after: int | None = None) -> LoadResult:
    """Load the register of ``root`` into a star under ``out_dir``.

    Every load writes the quarantine, the seven dimensions and the fact to a
    fresh folder of its own (``LoadResult.out_dir``), and is committed in the
    load log once both key audits come back empty. :func:`current_mart` names
    the last committed load, so a rerun replaces a stopped or older load whole,
    readers never see half a mart, and nothing is deleted. The prepared register
    is written once to the shared folder so it is derived a single time.
    """
    shared_dir(spark)
    log_dir, load = out_dir, f"load-{uuid.uuid4().hex[:12]}"
    out_dir = os.path.join(log_dir, load)
    log_load(spark, log_dir, load, "started")
    unfinished = interrupted_loads(spark, log_dir) - 1
    prepared, quarantine, _ = _prepared_from_register(spark, root)
    quarantine.write.parquet(os.path.join(out_dir, "quarantine"))
    prepared = written(prepared, "prepared")
    dims = build_dimensions(spark, prepared)
    names = {attr: name for attr, name in list(MART_FILES.items())[:stop_after] if attr != "fact"}
    by_attr = {attr: dims[name if attr in ("population", "weather") else attr] for attr, name in names.items()}
    side_by_side({a: lambda a=a: by_attr[a].write.parquet(os.path.join(out_dir, names[a])) for a in names})
    if stop_after is not None:
        raise LoadInterrupted(f"stopped after {len(names)} tables")
    stored = {
        k: spark.read.parquet(os.path.join(out_dir, MART_FILES[k]))
        for k in ("date", "location", "disaster", "summary", "costs")
    }
    build_fact(prepared, stored).write.parquet(os.path.join(out_dir, MART_FILES["fact"]))
    mart = written_mart(spark, out_dir)
    _audit(mart)
    counts = side_by_side({file_name: getattr(mart, attr).count for attr, file_name in MART_FILES.items()})
    log_load(spark, log_dir, load, "committed")
    return LoadResult(out_dir, counts, unfinished)


def log_load(spark: SparkSession, out_dir: str, load: str, status: str, batch: str | None = None, events: int = 0, set_aside: int = 0) -> None:
    """Enter a load in the log of a mart folder: the batch that it took in, its new events and the rows set aside."""
    entry = {"load": load, "status": status, "batch": batch, "events": events, "set_aside": set_aside}
    kinds = {"events": "long", "set_aside": "long"}
    row = spark.range(0, 1, 1, 1).select(*(F.lit(v).cast(kinds.get(k, "string")).alias(k) for k, v in entry.items()), F.current_timestamp().alias("at"))
    row.write.mode("append").parquet(os.path.join(out_dir, "_load_log"))


def interrupted_loads(spark: SparkSession, out_dir: str) -> int:
    """Loads into a mart folder that started after its last commit and never ended."""
    log = spark.read.parquet(os.path.join(out_dir, "_load_log"))
    last = log.filter(F.col("status") == "committed").agg(F.max("at")).first()[0]
    loads = log.groupBy("load").agg(F.min("at").alias("at"), F.bool_and(F.col("status") == "started").alias("open"))
    return loads.filter(F.col("open") & (F.lit(last).isNull() | (F.col("at") > F.lit(last)))).count()


def current_mart(spark: SparkSession, out_dir: str) -> str | None:
    """The folder of the last committed load into a mart folder, if any."""
    log = spark.read.parquet(os.path.join(out_dir, "_load_log")).filter(F.col("status") == "committed")
    load = log.agg(F.max_by("load", "at")).first()[0]
    return load and os.path.join(out_dir, load)


def mart_loads(spark: SparkSession, out_dir: str) -> list[str]:
    """Folders of the last committed load into a mart folder and of the batches appended to it since."""
    log = spark.read.parquet(os.path.join(out_dir, "_load_log")).filter(F.col("status").isin("committed", "appended"))
    loads = log.orderBy("at").collect()
    last = max((i for i, entry in enumerate(loads) if entry["status"] == "committed"), default=len(loads))
    return [os.path.join(out_dir, entry["load"]) for entry in loads[last:]]


def read_mart(spark: SparkSession, out_dir: str) -> Mart:
    """The last committed load into a mart folder, with the batches appended to it since."""
    loads = mart_loads(spark, out_dir)
    if not loads:
        raise FileNotFoundError(f"no committed load in {out_dir}")
    return written_mart(spark, *loads)


def _counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), "table_name string, rows long")


# Jobs over a warehouse folder: (spark, folder) -> DataFrame.


def _prepared(spark: SparkSession, root: str) -> DataFrame:
    return _prepared_from_register(spark, root)[0]


def build_dim_location_job(spark: SparkSession, root: str) -> DataFrame:
    return build_dim_location(_prepared(spark, root))


def build_dim_date_job(spark: SparkSession, root: str) -> DataFrame:
    return build_dim_date(_prepared(spark, root))


def build_dim_disaster_job(spark: SparkSession, root: str) -> DataFrame:
    return build_dim_disaster(_prepared(spark, root))


def build_dim_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return build_dim_summary(_prepared(spark, root))


def build_dim_costs_job(spark: SparkSession, root: str) -> DataFrame:
    return build_dim_costs(_prepared(spark, root))


def build_fact_table(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    prepared = written(_prepared(spark, root), "prepared")
    return build_fact(prepared, build_dimensions(spark, prepared))


def resolve_date_keys(spark: SparkSession, root: str) -> DataFrame:
    mart = load_mart(spark, root)
    return resolve_dates(_prepared(spark, root), mart.date).select("source_row_id", "start_date_key", "end_date_key")


def resolve_location_keys(spark: SparkSession, root: str) -> DataFrame:
    mart = load_mart(spark, root)
    return resolve_location(_prepared(spark, root), mart.location).select("source_row_id", "location_key")


def resolve_disaster_keys(spark: SparkSession, root: str) -> DataFrame:
    mart = load_mart(spark, root)
    return resolve_disaster(_prepared(spark, root), mart.disaster).select("source_row_id", "disaster_key")


def resolve_summary_keys(spark: SparkSession, root: str) -> DataFrame:
    mart = load_mart(spark, root)
    return resolve_summary(_prepared(spark, root), mart.summary).select("source_row_id", "summary_key")


def resolve_cost_keys(spark: SparkSession, root: str) -> DataFrame:
    mart = load_mart(spark, root)
    return resolve_costs(_prepared(spark, root), mart.costs).select("source_row_id", "cost_key")


def stage_mart(spark: SparkSession, root: str) -> DataFrame:
    result = stage_mart_to(spark, root, job_dir(spark, "mart"))
    return _counts_frame(spark, result.counts)


def rerun_mart_load(spark: SparkSession, root: str) -> DataFrame:
    """Stop a load part way, then rerun it into the same folder."""
    out_dir = job_dir(spark, "mart")
    try:
        stage_mart_to(spark, root, out_dir, stop_after=3)
    except LoadInterrupted:
        pass
    result = stage_mart_to(spark, root, out_dir)
    if result.unfinished != 1 or current_mart(spark, out_dir) != result.out_dir:
        raise RuntimeError("the interrupted load was not detected and replaced")
    return _counts_frame(spark, result.counts)


def audit_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return primary_key_violations(load_mart(spark, root).dimensions())


def audit_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    mart = load_mart(spark, root)
    return foreign_key_violations(mart.fact, mart.dimensions())


# Reference SQL (DuckDB dialect) over the warehouse tables, used by the tests.

_DIMENSION_KEYS = {
    "dim_date": "date_key",
    "dim_location": "location_key",
    "dim_disaster": "disaster_key",
    "dim_summary": "summary_key",
    "dim_costs": "costs_key",
    "dim_population": "pop_stats_key",
    "dim_weather": "weather_key",
}

AUDIT_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, COUNT(*) AS rows "
    f"FROM {t} GROUP BY {k} HAVING {k} IS NULL OR COUNT(*) > 1"
    for t, k in _DIMENSION_KEYS.items()
)

_FOREIGN_KEYS = {
    "start_date_key": ("dim_date", "date_key"),
    "end_date_key": ("dim_date", "date_key"),
    "location_key": ("dim_location", "location_key"),
    "disaster_key": ("dim_disaster", "disaster_key"),
    "summary_key": ("dim_summary", "summary_key"),
    "cost_key": ("dim_costs", "costs_key"),
    "pop_stats_key": ("dim_population", "pop_stats_key"),
    "weather_key": ("dim_weather", "weather_key"),
}

AUDIT_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS key_column, f.{c} AS key_value, COUNT(*) AS fact_rows FROM fact_event f "
    f"WHERE f.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {t} d WHERE d.{k} = f.{c}) GROUP BY f.{c}"
    for c, (t, k) in _FOREIGN_KEYS.items()
)
