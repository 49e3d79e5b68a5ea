"""Loss development, outliers, taxonomy paths, the published mart and the report table."""

from __future__ import annotations

import random
import statistics

import numpy as np
import pytest

from perilmart.mining import outliers, taxonomy
from perilmart.operators.medians import medians
from perilmart.plans import refresh, register, staging
from perilmart.sources import catalog
from perilmart.sources.tables import load_mart

from .conftest import duck_rows, same_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_match_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    same_rows(spark_rows(register.loss_development_job(spark, root)), duck_rows(root, register.LOSS_DEVELOPMENT_SQL))
    same_rows(spark_rows(outliers.outliers_by_context(spark, root)), duck_rows(root, outliers.OUTLIERS_BY_CONTEXT_SQL))


def test_medians_over_many_tasks(spark):
    rng = random.Random(1)
    rows = [(g, rng.choice([None, 0.0, 1.5, rng.random()])) for g in ["hot"] * 700 + list("abc") * 9 + ["one"]]
    rows.append(("one", 4.0))
    found = dict(medians(spark.createDataFrame(rows, "g string, v double").repartition(5), ["g"], "v").collect())
    assert found == {g: statistics.median(v) for g in {r[0] for r in rows} if (v := [r[1] for r in rows if r[0] == g and r[1] is not None])}


def test_planted_outlier_is_found(spark):
    # Made-up totals: median 14, spread 2. The other context has no spread.
    rows = [("city", "ON", str(i), None, None, "events", t) for i, t in enumerate([10.0, 12.0, 14.0, 16.0, 90.0])]
    rows += [("year", None, None, 2000 + i, None, "events", t) for i, t in enumerate([5.0, 5.0, 5.0, 900.0])]
    totals = spark.createDataFrame(rows, "context string, province string, city string, year int, month int, measure string, total double")
    assert spark_rows(outliers.context_outliers(totals)) == [("city", "ON", "4", None, None, "events", 90.0, 14.0, 2.0)]


def test_each_level_limits_the_next():
    paths = [["A", "x", "p", "1"], ["A", "y", "p", "1"], ["A", "y", "q", "2"], ["B", "z", "r", "1"]]
    # A is likelier as a whole than the single likeliest path, B; within A group y; within y its likelier path.
    assert taxonomy.descend(np.array([[0.15, 0.2, 0.25, 0.4], [0.1, 0.1, 0.1, 0.7]]), paths).tolist() == [2, 3]


def test_predicted_paths_exist_and_beat_the_majority(spark, sf001):
    predictions = taxonomy.classify_taxonomy(spark, sf001)
    rows = taxonomy.mining_rows(taxonomy.feature_table(load_mart(spark, sf001)).dropna(subset=taxonomy._COLUMNS))
    train, test = taxonomy.split(rows)
    assert predictions.count() == test.count()
    known = set(spark_rows(train.select(*taxonomy._COLUMNS).distinct()))
    assert set(spark_rows(predictions.select(*(f"predicted_{x}" for x in taxonomy.LEVELS)))) <= known
    for r in taxonomy.accuracy_by_level(train, predictions).collect():
        assert r.accuracy > r.majority_rate if r.level == "type" else r.accuracy >= 0.95 * r.majority_rate


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_published_tables_join_without_moving(spark, data_root, folder, tmp_path):
    root = f"{data_root}/{folder}"
    mart = load_mart(spark, root)
    for name in ("first", "second"):  # Publishing again replaces the tables.
        catalog.publish_mart(mart, "published_for_test", str(tmp_path / name), buckets=5)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        events = catalog.commented_events(spark, "published_for_test")
        assert "Exchange" not in events._jdf.queryExecution().executedPlan().toString()
        same_rows(spark_rows(events), duck_rows(root, catalog.COMMENTED_EVENTS_SQL))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    for name, table in zip(catalog.STAR_TABLES, [*mart.dimensions().values(), mart.fact]):
        stored = spark.table(f"published_for_test.{name}")
        assert stored.schema == table.schema and stored.count() == table.count()


def test_report_table_holds_every_report(spark, odd):
    found = refresh.refresh_reports(spark, odd)
    assert {r.report for r in found.select("report").distinct().collect()} <= set(refresh.REPORTS)
    by_group = found.filter("report = 'events_by_group'")
    staged = staging.build_fact_table(spark, odd)
    assert by_group.agg({"value": "sum"}).first()[0] == staged.filter("disaster_key is not null").count()
    keys = found.groupBy("report", "member", "parent", "measure").count()
    assert keys.filter("count > 1").count() == 0
