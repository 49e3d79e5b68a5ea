"""Structured Streaming over the event register feed.

Three continuous jobs read register files as they land (``readStream`` with an
explicit schema, a bounded number of files per micro-batch) and keep their
progress in a checkpoint folder, so a stopped job resumes where it left off:

* staging: rows are typed and appended to one table, with the reason for those
  set aside; the table's own log keeps half-written and replayed batches out;
* running province totals: a stateful aggregation (state is one row per
  province), appended in full after each batch; the latest batch counts;
* daily intake: rows and late rows per arrival day, also a stateful
  aggregation whose state is one row per calendar day.

Nothing that an earlier run wrote is replaced or removed.

No watermark is set: the feed delivers rows years after the event, and no row
may be dropped as late. State stays bounded because its keys (provinces,
calendar days) are.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from .. import schema as S
from ..functions.dates import date_cell
from ..functions.places import alias_rules, parse_place_compat
from ..plans.register import quarantine_reason, split_register, type_register
from ..session import job_dir
from ..sources.tables import province_aliases, table_path

#: Most parts that the running totals of a stream are kept in.
STATE_PARTS = 8


def register_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """The register feed as a stream. ``source`` is the landing folder or a single file.

    Spark streams a single file only if it is named by a pattern, so the last
    character is written as one; this works on any store that Spark reads.
    """
    source = source.rstrip("/")
    reader = spark.readStream.schema(S.RAW_REGISTER).option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{source[:-1]}[{source[-1]}]")


def _run(spark: SparkSession, writer: DataStreamWriter, out_dir: str) -> None:
    """Process what has arrived since the last run over the same checkpoint, then stop.

    A stream keeps the settings that it starts with. Its state is a row per
    province or day however much arrives, so every batch keeps it in a few
    parts, not in as many as the session shuffles large tables into.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), STATE_PARTS)))
    try:
        query = writer.option("checkpointLocation", os.path.join(out_dir, "_checkpoint")).trigger(availableNow=True).start()
    finally:
        spark.conf.set(setting, before)
    query.awaitTermination()


def stage_stream(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Type and append the register rows that arrived; returns all clean rows staged so far.

    Blank and note rows are in the same table (``out_dir``/staged), in
    partitions named for their ``reason``.
    """
    table = os.path.join(out_dir, "staged")
    clean, quarantine = split_register(register_stream(spark, source))
    rows = clean.withColumn("reason", F.lit("clean")).unionByName(quarantine)
    _run(spark, rows.writeStream.format("parquet").option("path", table).partitionBy("reason"), out_dir)
    return spark.read.schema(rows.schema).parquet(table).filter("reason = 'clean'").select(*clean.columns)


def _append_totals(totals: DataFrame, table: str) -> DataStreamWriter:
    """Append all totals after each batch, marked with its number and the time of writing."""

    def write(batch: DataFrame, number: int) -> None:
        version = F.struct(F.lit(number).cast("long").alias("batch"), F.lit(time.time_ns()).alias("written"))
        batch.withColumn("version", version).write.mode("append").parquet(table)

    return totals.writeStream.outputMode("complete").foreachBatch(write)


def _latest_totals(spark: SparkSession, table: str) -> DataFrame:
    """The totals after the last batch; of a batch written again after a failure, the last copy."""
    rows = spark.read.parquet(table)
    return rows.join(F.broadcast(rows.agg(F.max("version").alias("version"))), "version").drop("version")


def casualty_totals_stream(spark: SparkSession, source: str, rules: dict[str, str], out_dir: str) -> DataFrame:
    """Running events, fatalities and injuries per parsed province."""
    table = os.path.join(out_dir, "totals")
    rows = register_stream(spark, source)
    clean = type_register(rows.filter(quarantine_reason(rows).isNull()))
    totals = clean.groupBy(parse_place_compat(F.col("place"), rules)["province"].alias("province")).agg(
        F.count(F.lit(1)).alias("events"), F.sum("fatalities").alias("fatalities"), F.sum("injured").alias("injured")
    )
    _run(spark, _append_totals(totals, table), out_dir)
    return _latest_totals(spark, table).select("province", "events", "fatalities", "injured")


def daily_intake_stream(spark: SparkSession, source: str, out_dir: str, days: int = 365) -> DataFrame:
    """Rows received and late rows per arrival day."""
    table = os.path.join(out_dir, "daily")
    rows = register_stream(spark, source)
    event_date = F.coalesce(date_cell(F.col("end_date")), date_cell(F.col("start_date")))
    late = (
        quarantine_reason(rows).isNull()
        & event_date.isNotNull()
        & (F.col("received_at") > F.date_add(event_date, days).cast("timestamp_ntz"))
    )
    daily = rows.groupBy(F.to_date("received_at").alias("intake_day")).agg(
        F.count(F.lit(1)).alias("rows_received"), F.count_if(late).alias("late_rows")
    )
    _run(spark, _append_totals(daily, table), out_dir)
    return _latest_totals(spark, table).select("intake_day", "rows_received", "late_rows")


# Jobs over a warehouse folder: (spark, folder) -> DataFrame.


def stream_stage_register(spark: SparkSession, root: str) -> DataFrame:
    return stage_stream(spark, table_path(root, "event_register"), job_dir(spark, "stream-stage"))


def stream_casualties_by_province(spark: SparkSession, root: str) -> DataFrame:
    rules = alias_rules(province_aliases(spark, root), later_rule_wins=True)
    return casualty_totals_stream(spark, table_path(root, "event_register"), rules, job_dir(spark, "stream-totals"))


def stream_daily_intake(spark: SparkSession, root: str) -> DataFrame:
    return daily_intake_stream(spark, table_path(root, "event_register"), job_dir(spark, "stream-daily"))

