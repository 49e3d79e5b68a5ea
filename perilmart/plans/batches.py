"""Loading a register batch by batch into one mart.

Every batch gets a folder of its own for its new dimension members, its facts
and the rows it set aside. The mart's load log is the ledger: readers see a batch
only once it is entered there, after both key audits, so a stopped batch leaves
the mart as it was. Rows are known by their register number: whatever batch
brings one again, it is loaded once.

Members that the mart already has are reused and new ones numbered after them,
so keys never change or recur. What an event's keys lead to does not depend on
how the register was cut into batches.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.places import alias_rules
from ..operators.audit import foreign_key_violations, primary_key_violations
from ..operators.keys import dense_keys, first_appearance, spread
from ..session import job_dir, shared_dir, written
from ..sources.tables import MART_TABLES, Mart, load_mart, province_aliases, raw_register
from . import staging
from .register import clean_register, split_register

#: Dimensions that grow, with their keys and the columns that tell members apart.
MEMBERS = {
    "date": ("date_key", S.DATE_ATTRIBUTES),
    "location": ("location_key", staging.LOCATION_TUPLE),
    "disaster": ("disaster_key", staging.DISASTER_TUPLE),
    "costs": ("costs_key", S.COST_COLUMNS),
}
SUMMARY = ["summary", "keyword1", "keyword2", "keyword3"]


@dataclass
class BatchResult:
    """New rows by table; all are 0 where the mart already had the whole batch."""

    counts: dict[str, int]
    set_aside: int = 0


def _unseen(candidates: DataFrame, existing: DataFrame, columns: list[str]) -> DataFrame:
    """Candidate tuples absent from ``existing`` (null equal to null)."""
    known = existing.select(*[F.col(c).alias(f"_old_{c}") for c in columns]).distinct()
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in columns))
    return candidates.join(known, same, "left_anti")


def _next_keys(mart: Mart) -> dict[str, int]:
    """By dimension, the key after the largest in use."""
    keys = {name: key for name, (key, _) in MEMBERS.items()} | {"summary": "summary_key"}
    tops = [getattr(mart, name).agg(F.lit(name).alias("name"), F.max(key).alias("top")) for name, key in keys.items()]
    return {name: 0 if top is None else top + 1 for name, top in reduce(DataFrame.unionByName, tops).collect()}


def append_batch(mart: Mart, prepared: DataFrame, folder: str) -> Mart:
    """Write a batch's new members and facts under ``folder``; return the mart that they make with the old ones.

    New members get keys after the largest in use, in order of first appearance
    in the batch. Facts resolve their keys against old and new members by the
    first-match rules of a full load.
    """
    first = _next_keys(mart)

    def add(name: str, key: str, columns: list[str]) -> DataFrame:
        if name == "summary":
            members, ordinal = prepared.select("source_row_id", *columns), "source_row_id"
        elif name == "date":
            members, ordinal = _unseen(staging.date_members(prepared), mart.date, columns), "ord"
        else:
            members, ordinal = first_appearance(prepared, columns, "source_row_id"), "source_row_id"
            members = _unseen(members, getattr(mart, name), columns)
        return save(name, dense_keys(members, ordinal, key, first[name]).select(key, *columns))

    def save(name: str, rows: DataFrame) -> DataFrame:
        path = os.path.join(folder, staging.MART_FILES[name])
        rows.write.parquet(path)
        return getattr(mart, name).unionByName(prepared.sparkSession.read.schema(MART_TABLES[name][1]).parquet(path))

    dimensions = MEMBERS | {"summary": ("summary_key", SUMMARY)}
    grown = staging.side_by_side({name: lambda name=name, rest=rest: add(name, *rest) for name, rest in dimensions.items()})
    return replace(mart, **grown, fact=save("fact", staging.build_fact(prepared, grown)))


def audit_batch(mart: Mart, added: Mart, grown: Mart) -> None:
    """Raise unless the mart still holds its primary and foreign keys.

    The older tables passed when they were loaded and dimensions only grow. So it
    is enough that new members have unique keys above all older ones, and that
    the new facts' keys lead to a member.
    """
    first = _next_keys(mart)
    keys = {name: key for name, (key, _) in MEMBERS.items()} | {"summary": "summary_key"}
    lowest = [getattr(added, name).filter(F.col(key) < first[name]).select(F.lit(name)) for name, key in keys.items()]
    faults = {
        "reused": lambda: reduce(DataFrame.unionAll, lowest).limit(1).count(),
        "primary": lambda: primary_key_violations({k: v for k, v in added.dimensions().items() if v is not None}).limit(1).count(),
        "foreign": lambda: foreign_key_violations(added.fact, grown.dimensions()).limit(1).count(),
    }
    found = [name for name, count in staging.side_by_side(faults).items() if count]
    if found:
        raise RuntimeError(f"the batch failed its key audits: {', '.join(found)}")


def _empty_mart(spark: SparkSession) -> Mart:
    return Mart(**{name: spark.createDataFrame([], schema) for name, (_, schema) in MART_TABLES.items()})


def load_batch(spark: SparkSession, out_dir: str, name: str, raw: DataFrame, rules: dict[str, str]) -> BatchResult:
    """Take the register rows ``raw`` into the mart in ``out_dir`` as batch ``name``.

    The first batch starts the mart. Rows that an earlier batch brought are left
    out, set aside ones too; blank and note rows go to the batch's ``quarantine``.
    """
    shared_dir(spark)
    load = f"batch-{uuid.uuid4().hex[:12]}"
    staging.log_load(spark, out_dir, load, "started", name)
    loads = staging.mart_loads(spark, out_dir)
    mart = staging.written_mart(spark, *loads) if loads else _empty_mart(spark)
    if loads:
        # Only files whose numbers overlap those of the batch are read.
        low, high = raw.agg(F.min("source_row_id"), F.max("source_row_id")).first()
        aside = spark.read.schema("source_row_id long").parquet(*(os.path.join(x, "quarantine") for x in loads))
        known = mart.fact.select(F.col("event_key").alias("source_row_id")).unionByName(aside)
        raw = raw.join(known.filter(F.col("source_row_id").between(low, high)), "source_row_id", "left_anti")
    folder = os.path.join(out_dir, load)
    split_register(raw)[1].write.parquet(os.path.join(folder, "quarantine"))
    set_aside = spark.read.parquet(os.path.join(folder, "quarantine")).count()
    prepared = written(staging.prepare(clean_register(spread(raw)), rules), "prepared")
    events = prepared.count()
    if loads and not events + set_aside:
        staging.log_load(spark, out_dir, load, "repeated", name)
        return BatchResult({file: 0 for file in staging.MART_FILES.values()})
    if not loads:
        for dim, key in (("population", "pop_stats_key"), ("weather", "weather_key")):
            path = os.path.join(folder, staging.MART_FILES[dim])
            staging.placeholder_dimension(spark, key).write.parquet(path)
            mart = replace(mart, **{dim: spark.read.schema(MART_TABLES[dim][1]).parquet(path)})
    grown = append_batch(mart, prepared, folder)
    tables = [*MEMBERS, "summary", "fact"]
    added = {x: spark.read.schema(MART_TABLES[x][1]).parquet(os.path.join(folder, staging.MART_FILES[x])) for x in tables}
    audit_batch(mart, Mart(**added, population=None, weather=None), grown)
    staging.log_load(spark, out_dir, load, "appended" if loads else "committed", name, events, set_aside)
    return BatchResult(staging.side_by_side({staging.MART_FILES[x]: rows.count for x, rows in added.items()}), set_aside)


def append_to_mart(spark: SparkSession, root: str, out_dir: str) -> BatchResult:
    """Append the register of the warehouse folder ``root``, a later batch, to the mart in ``out_dir``."""
    rules = alias_rules(province_aliases(spark, root), later_rule_wins=True)
    return load_batch(spark, out_dir, root, raw_register(spark, root), rules)


def described_facts(mart: Mart) -> DataFrame:
    """One row for each fact with what its keys lead to; null behind a null key."""
    dates = {
        role: mart.date.select(F.col("date_key").alias(f"{role}_date_key"), *(F.col(c).alias(f"{role}_{c}") for c in staging.DATE_TUPLE))
        for role in ("start", "end")
    }
    path = staging.DISASTER_TUPLE[:4]
    return (
        mart.fact.join(mart.summary.select("summary_key", "summary"), "summary_key", "left")
        .join(dates["start"], "start_date_key", "left")
        .join(dates["end"], "end_date_key", "left")
        .join(mart.location.drop("canada"), "location_key", "left")
        .join(mart.disaster.select("disaster_key", *path), "disaster_key", "left")
        .join(mart.costs.select(F.col("costs_key").alias("cost_key"), *staging.COST_LOOKUP), "cost_key", "left")
        .select(
            "event_key",
            *(f"{role}_{c}" for role in ("start", "end") for c in staging.DATE_TUPLE),
            "city", "province", "country", *path, "summary", *staging.COST_LOOKUP, *S.MEASURE_COLUMNS,
        )
    )


# Jobs over a warehouse folder: (spark, folder) -> DataFrame.


def incremental_mart_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the register into a new mart year by year as it came in; the facts with what they point at.

    The last year is offered twice, as by a feed that resumes where it stopped.
    """
    raw = raw_register(spark, root)
    rules = alias_rules(province_aliases(spark, root), later_rule_wins=True)
    out_dir = job_dir(spark, "mart")
    year = F.year("received_at")
    years = sorted(r[0] for r in raw.select(year).distinct().collect())
    for y in [*years, *years[-1:]]:
        load_batch(spark, out_dir, str(y), raw.filter(year == y), rules)
    return described_facts(staging.read_mart(spark, out_dir)) if years else described_facts(_empty_mart(spark))


def append_register_batch(spark: SparkSession, root: str) -> DataFrame:
    """Append the register of ``root`` to the mart of ``root`` as a later batch.

    The appended members and facts are written to a new folder under the shared
    folder (the warehouse itself is left as it is); returns per table the rows
    before, the rows appended and the rows after.
    """
    mart = load_mart(spark, root)
    prepared = written(staging.prepare(clean_register(spread(raw_register(spark, root))), alias_rules(province_aliases(spark, root))), "prepared")
    grown = append_batch(mart, prepared, job_dir(spark, "append"))
    counts = []
    for name in (*MEMBERS, "summary", "fact"):
        before, after = getattr(mart, name).count(), getattr(grown, name).count()
        counts.append((name, before, after - before, after))
    return spark.createDataFrame(counts, "table_name string, rows_before long, rows_appended long, rows_after long")
