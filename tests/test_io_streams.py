"""CSV round trips, heavy hitters and the streaming jobs against batch results."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from perilmart.functions.places import alias_rules
from perilmart.plans import approx, register
from perilmart.sources import csv_io
from perilmart.sources.tables import load_mart, province_aliases, raw_register, table_path
from perilmart.streaming import register_stream


def test_csv_round_trip_keeps_null_and_empty(spark):
    # Made-up rows with the awkward cases: null, empty, quotes, commas, newlines.
    df = spark.createDataFrame(
        [(1, None, True), (2, "", False), (3, 'a,"b"\nc', None), (4, " x ", True), (4, " x ", True)],
        "k long, s string, b boolean",
    )
    path = os.path.join(tempfile.mkdtemp(prefix="perilmart-csv-"), "t")
    csv_io.write_csv(df, path)
    back = csv_io.read_csv(spark, path, df.schema)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_mart_round_trip(spark, odd):
    mart = load_mart(spark, odd)
    path = os.path.join(tempfile.mkdtemp(prefix="perilmart-csv-"), "summary")
    csv_io.write_csv(mart.summary, path)
    back = csv_io.read_csv(spark, path, mart.summary.schema)
    assert back.exceptAll(mart.summary).count() == 0 and mart.summary.exceptAll(back).count() == 0


def test_heavy_hitters_match_exact_counts(spark, odd):
    raw = raw_register(spark, odd)
    got = {r["place"]: r["rows"] for r in approx.heavy_hitter_places(raw).collect()}
    clean = raw.filter(register.quarantine_reason(raw).isNull() & F.col("place").isNotNull())
    n = clean.count()
    exact = {r["place"]: r["count"] for r in clean.groupBy("place").count().collect()}
    assert got == {p: c for p, c in exact.items() if c >= 0.01 * n}


def test_streams_stopped_between_files_equal_batch(spark, odd, tmp_path):
    """The feed lands in three parts by time of arrival; each job stops after each part and starts again."""
    feed, out = str(tmp_path / "feed"), str(tmp_path)
    raw = raw_register(spark, odd)
    rules = alias_rules(province_aliases(spark, odd))
    parts = raw.withColumn("part", F.ntile(3).over(Window.orderBy("received_at", "source_row_id")))
    for part in (1, 2, 3, None):
        if part:
            parts.filter(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(feed)
        staged = register_stream.stage_stream(spark, feed, f"{out}/stage")
        totals = register_stream.casualty_totals_stream(spark, feed, rules, f"{out}/totals")
        daily = register_stream.daily_intake_stream(spark, feed, f"{out}/daily")
        if part == 1:
            assert 0 < staged.count() < raw.count() / 2

    clean = register.read_clean_register(spark, odd)
    assert staged.exceptAll(clean).count() == 0 and clean.exceptAll(staged).count() == 0
    aside = spark.read.parquet(f"{out}/stage/staged").filter("reason != 'clean'")
    assert aside.count() == raw.count() - clean.count()

    places = register.parsed_places(register.read_typed_register(spark, odd), rules)
    batch = (
        clean.join(places.select("source_row_id", "province"), "source_row_id")
        .groupBy("province")
        .agg(F.count(F.lit(1)).alias("events"), F.sum("fatalities").alias("fatalities"), F.sum("injured").alias("injured"))
    )
    assert totals.exceptAll(batch).count() == 0 and batch.exceptAll(totals).count() == 0

    sums = daily.agg(F.sum("rows_received"), F.sum("late_rows")).first()
    assert sums[0] == raw.count() and sums[1] == register.late_reports(clean).count()


def test_single_file_is_streamed(spark, odd, tmp_path):
    staged = register_stream.stage_stream(spark, table_path(odd, "event_register"), str(tmp_path))
    assert staged.count() == register.read_clean_register(spark, odd).count()


def test_state_of_totals_has_few_parts_whatever_the_session_shuffles_into(spark, odd, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        daily = register_stream.daily_intake_stream(spark, table_path(odd, "event_register"), str(tmp_path))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert daily.agg(F.sum("rows_received")).first()[0] == raw_register(spark, odd).count()
    parts = [p for p in os.listdir(tmp_path / "_checkpoint/state/0") if p.isdigit()]
    assert len(parts) == register_stream.STATE_PARTS


def test_province_totals_keep_their_state_in_few_parts(spark, odd, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        rules = alias_rules(province_aliases(spark, odd))
        totals = register_stream.casualty_totals_stream(spark, table_path(odd, "event_register"), rules, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert totals.agg(F.sum("events")).first()[0] == register.read_clean_register(spark, odd).count()
    assert len([p for p in os.listdir(tmp_path / "_checkpoint/state/0") if p.isdigit()]) == register_stream.STATE_PARTS
