"""Mining: known answers, laws of the clustering fit, and classifier quality."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from perilmart.mining import classify, kprototypes, reports
from perilmart.mining.features import NOMINAL, NUMERIC, feature_table, learn_preparation, mining_rows, modes
from perilmart.mining.kprototypes import nearest
from perilmart.plans.register import read_clean_register
from perilmart.sources.tables import load_mart

from .conftest import duck_rows, same_rows, spark_rows


def test_choose_k():
    assert reports.choose_k(990) == 22
    assert reports.choose_k(1) == 1 and reports.choose_k(0) == 1
    assert reports.choose_k(150_000, cap=22) == 22


def test_mean_and_mode_fill(spark):
    df = spark.createDataFrame([(1.0, "a"), (None, "a"), (3.0, None), (None, "b")], "x double, s string")
    assert modes(df, ["s"]) == {"s": "a"}
    mean = df.agg(F.avg("x")).first()[0]
    filled = df.select(F.coalesce("x", F.lit(mean))).collect()
    assert [r[0] for r in filled] == [1.0, 2.0, 3.0, 2.0]
    tie = spark.createDataFrame([("b",), ("a",)], "s string")
    assert modes(tie, ["s"]) == {"s": "a"}


def test_mixed_distance():
    # Range 0..10 scaled: row (5, a) against centroid (0, b) is 0.25 + 1.
    x = np.array([[0.5]])
    labels = np.array([["a"]], dtype=object)
    best, dist = nearest(x, labels, np.array([[0.0], [0.5]]), np.array([["b"], ["b"]], dtype=object))
    assert best[0] == 1 and dist[0] == pytest.approx(1.0)
    best, dist = nearest(x, labels, np.array([[0.0]]), np.array([["b"]], dtype=object))
    assert dist[0] == pytest.approx(1.25)
    # Ties go to the lowest cluster; a null nominal differs from every value.
    best, _ = nearest(x, np.array([[None]], dtype=object), np.array([[0.5], [0.5]]), np.array([[None], ["a"]], dtype=object))
    assert best[0] == 0


def test_sizes_and_global_outliers_on_logged_sizes(spark):
    sizes = [10, 51, 48, 54, 33, 20, 18, 23, 56, 22, 67, 61, 68, 23, 41, 32, 51, 161, 60, 17, 29, 45]
    members = spark.createDataFrame(
        [(i * 1000 + j, i) for i, n in enumerate(sizes) for j in range(n)], "event_key long, cluster int"
    )
    pct = {r["cluster"]: r["pct"] for r in reports.cluster_sizes_frame(members).collect()}
    assert pct[0] == 1 and pct[17] == 16
    flagged = reports.global_outliers_frame(members).select("cluster").distinct().collect()
    assert [r[0] for r in flagged] == [0]


def test_contextual_outlier_ratio(spark):
    from perilmart.sources.tables import Mart

    def mart_for(totals):
        location = spark.createDataFrame(
            [(i, f"City{i}", "ON", "Canada", True) for i in range(len(totals))],
            "location_key long, city string, province string, country string, canada boolean",
        )
        fact = spark.createDataFrame([(i, t) for i, t in enumerate(totals)], "location_key long, injured int")
        return Mart(fact, None, location, None, None, None, None, None)

    assert spark_rows(reports.contextual_outliers_frame(mart_for([950, 100, 90]))) == [("City0", 950, 100)]
    assert spark_rows(reports.contextual_outliers_frame(mart_for([900, 100, 90]))) == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feature_table_matches_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    same_rows(spark_rows(feature_table(load_mart(spark, root))), duck_rows(root, reports.FEATURE_TABLE_SQL))


def test_scaled_features_in_unit_range(spark, sf001):
    rows = mining_rows(feature_table(load_mart(spark, sf001)))
    prep = learn_preparation(rows)
    scaled = prep.scale(prep.impute(rows))
    bounds = scaled.agg(*[F.min(c) for c in NUMERIC], *[F.max(c) for c in NUMERIC]).first()
    assert all(v is None or 0.0 <= v <= 1.0 for v in bounds)


def test_clustering_laws(spark, sf001):
    run = reports.clustering_run(spark, sf001)
    members = run.members()
    sizes = {r["cluster"]: r["n"] for r in members.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sizes == dict(enumerate(run.model.sizes))
    assert sum(sizes.values()) == run.prepared.count()
    assert run.model.converged
    # At convergence every centroid is its members' mean.
    means = members.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in NUMERIC]).collect()
    for r in means:
        centroid = run.model.centroids[r["cluster"]]
        for c in NUMERIC:
            if r[c] is not None:
                assert r[c] == pytest.approx(centroid.numeric[c], rel=1e-9, abs=1e-12)
    profile = reports.cluster_profile_frame(run).collect()
    total = [p for p in profile if p["cluster"] == "all"][0]["rows"]
    assert sum(p["rows"] for p in profile if p["cluster"] != "all") == total


def test_profile_reads_numerics_once_for_clusters_and_all_data(spark, sf001):
    run = reports.clustering_run(spark, sf001)
    profile = reports.cluster_profile_frame(run)
    members = run.members().toPandas()
    for row in profile.collect():
        part = members if row["cluster"] == "all" else members[members["cluster"] == int(row["cluster"])]
        assert row["rows"] == len(part)
        for n in NUMERIC:
            assert row[n] == pytest.approx(part[f"orig_{n}"].mean())
        for n in NOMINAL:
            counts = part[n].value_counts()
            assert row[n] == (min(counts[counts == counts.max()].index) if len(counts) else None)
    # Only nominals are laid out one value a line.
    lines = [line for line in profile._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Generate inline" in line and "orig_" in line]
    assert not lines


def test_seeds_do_not_depend_on_partitioning(spark, sf001):
    rows = mining_rows(feature_table(load_mart(spark, sf001)))

    def seeds(parts):
        dealt = rows.repartition(parts)
        prep = learn_preparation(dealt)
        return kprototypes.seed_centroids(prep.scale(prep.impute(dealt)), 22, 10, tuple(NOMINAL))

    first = seeds(3)
    assert len(first) == 22 and first == seeds(4) == seeds(7)


def test_stopped_fit_reports_the_means_of_its_members(spark, sf001):
    _, prepared, nominal = reports.prepare_rows(load_mart(spark, sf001))
    prepared = prepared.cache()
    model = kprototypes.fit(prepared, k=5, max_iter=2, nominal=nominal)
    assert not model.converged and model.iterations == 2
    means = model.assign(prepared).groupBy("cluster").agg(F.count("*").alias("n"), *[F.avg(c).alias(c) for c in NUMERIC])
    found = {r["cluster"]: r for r in means.collect()}
    assert sorted(found) == list(range(len(model.centroids)))
    for i, centroid in enumerate(model.centroids):
        assert found[i]["n"] == model.sizes[i]
        for c in NUMERIC:
            assert found[i][c] == pytest.approx(centroid.numeric[c], rel=1e-9, abs=1e-12)
    prepared.unpersist()


def test_classifier_beats_majority(spark, sf001):
    row = classify.disaster_type_accuracy(spark, sf001).first()
    assert row["test_rows"] > 0
    assert row["accuracy"] > row["majority_rate"]


def plain_fit(rows, k, seeds, nominal):
    """Mixed k-means over a list of rows in plain Python; members by cluster."""
    centroids, before = seeds, None
    while True:
        far = lambda r, c: sum((r[n] - c[0][n]) ** 2 for n in NUMERIC) + sum(r[n] is None or r[n] != c[1][n] for n in nominal)
        where = [min(range(len(centroids)), key=lambda i: (far(r, centroids[i]), i)) for r in rows]
        if where == before:
            return where, centroids
        before, used = where, sorted(set(where))
        groups = [[r for r, w in zip(rows, where) if w == i] for i in used]
        mode = lambda values: min(set(values), key=lambda v: (-values.count(v), v)) if values else None
        centroids = [
            ({n: sum(r[n] for r in g) / len(g) for n in NUMERIC}, {n: mode([r[n] for r in g if r[n] is not None]) for n in nominal}) for g in groups
        ]
        before = [used.index(w) for w in where]


def test_fit_equals_plain_clustering_and_scores_unseen_rows(spark, tmp_path):
    # Made-up rows in three heaps, with nulls, ties and repeats.
    rng = np.random.default_rng(5)
    rows = []
    for i in range(90):
        heap = i % 3
        numeric = {n: round(float(rng.normal(heap / 2, 0.05)), 3) for n in NUMERIC}
        rows.append({"event_key": i, **numeric, **{n: [None, "a", f"v{heap}", f"v{heap}"][int(rng.integers(4))] for n in NOMINAL}})
    rows += rows[:10]
    schema = ", ".join(["event_key long", *(f"{n} double" for n in NUMERIC), *(f"{n} string" for n in NOMINAL)])
    prepared = spark.createDataFrame([tuple(r.values()) for r in rows], schema).repartition(3)
    seeds = [(c.numeric, c.nominal) for c in kprototypes.seed_centroids(prepared, 4, 10, tuple(NOMINAL))]
    model = kprototypes.fit(prepared, k=4, nominal=tuple(NOMINAL))
    where, centroids = plain_fit(rows, 4, seeds, NOMINAL)
    assert model.sizes == [where.count(i) for i in range(len(centroids))]
    for found, (numeric, nominal) in zip(model.centroids, centroids):
        assert found.numeric == pytest.approx(numeric) and found.nominal == nominal

    prep = learn_preparation(prepared)
    reports.StoredClusters(prep, model.centroids).save(spark, str(tmp_path / "model"))
    stored = reports.StoredClusters.load(spark, str(tmp_path / "model"))
    assert stored == reports.StoredClusters(prep, model.centroids)
    whole = {r.event_key: (r.cluster, r.distance) for r in stored.score(prepared).collect()}
    part = stored.score(prepared.filter("event_key % 7 = 0")).collect()
    assert part and all(whole[r.event_key] == (r.cluster, r.distance) for r in part)


def test_register_events_get_clusters_of_the_mart(spark, odd):
    scored = reports.score_register_clusters(spark, odd).collect()
    clean = read_clean_register(spark, odd)
    assert sorted(r.source_row_id for r in scored) == sorted(r[0] for r in clean.select("source_row_id").collect())
    clusters = {r["cluster"] for r in reports.cluster_events(spark, odd).collect()}
    assert {r.cluster for r in scored} <= clusters and all(r.distance >= 0 for r in scored)


def test_changed_warehouse_is_fitted_anew(spark, odd, tmp_path):
    root = str(tmp_path)
    for name, table in load_mart(spark, odd).tables().items():
        table.write.parquet(f"{root}/{name}.parquet")
    first = reports.clustering_run(spark, root, k=2, max_iter=1)
    assert reports.clustering_run(spark, root, k=2, max_iter=1) is first
    load_mart(spark, odd).fact.limit(50).write.mode("append").parquet(f"{root}/fact_event.parquet")
    assert sum(reports.clustering_run(spark, root, k=2, max_iter=1).model.sizes) > sum(first.model.sizes)


def test_fit_counts_texts_that_nearly_all_differ(spark):
    # Made-up rows: more texts than are counted in an array, few of them shared, in two heaps.
    rng = np.random.default_rng(7)
    rows = []
    for i in range(7_000):
        text = f"shared {i % 2}" if i % 5 == 0 else f"pair {i // 4}" if i % 5 == 1 else None if i % 5 == 2 else f"text {i}"
        rows.append({"event_key": i, **{n: round(float(rng.normal(i % 2 / 4, 0.1)), 2) for n in NUMERIC}, "country": f"c{i % 3}", "summary": text})
    nominal = ("country", "summary")
    schema = ", ".join(["event_key long", *(f"{n} double" for n in NUMERIC), "country string, summary string"])
    prepared = spark.createDataFrame([tuple(r.values()) for r in rows], schema)
    seeds = [(c.numeric, c.nominal) for c in kprototypes.seed_centroids(prepared, 3, 10, nominal)]
    model = kprototypes.fit(prepared, k=3, nominal=nominal)
    where, centroids = plain_fit(rows, 3, seeds, nominal)
    assert model.sizes == [where.count(i) for i in range(len(centroids))]
    for found, (numeric, labels) in zip(model.centroids, centroids):
        assert found.numeric == pytest.approx(numeric) and found.nominal == labels


def test_rounds_compare_only_rows_that_may_still_move(spark, monkeypatch):
    # Made-up rows in two overlapping heaps, a few of them without a text.
    monkeypatch.setattr(kprototypes, "_MANY", 1)
    left, narrow = [], kprototypes._Rounds._narrow

    def watched(rounds, *args):
        lines = narrow(rounds, *args)
        left.append(rounds.open[-1].n)
        return lines

    monkeypatch.setattr(kprototypes._Rounds, "_narrow", watched)
    rng = np.random.default_rng(11)
    rows = []
    for i in range(3_000):
        numeric = {n: float(np.clip(rng.normal(0.4 + i % 2 / 5, 0.15), 0, 1)) for n in NUMERIC}
        rows.append({"event_key": i, **numeric, "country": None if i % 50 == 0 else f"c{i % 3}"})
    schema = ", ".join(["event_key long", *(f"{n} double" for n in NUMERIC), "country string"])
    prepared = spark.createDataFrame([tuple(r.values()) for r in rows], schema)
    seeds = [(c.numeric, c.nominal) for c in kprototypes.seed_centroids(prepared, 4, 10, ("country",))]
    model = kprototypes.fit(prepared, k=4, nominal=("country",))
    where, centroids = plain_fit(rows, 4, seeds, ("country",))
    assert model.converged and model.sizes == [where.count(i) for i in range(len(centroids))]
    for found, (numeric, labels) in zip(model.centroids, centroids):
        assert found.numeric == pytest.approx(numeric) and found.nominal == labels
    assert left and min(left) < len(rows) / 4


def test_leads_shrink_by_no_more_than_the_reach_of_a_move():
    rng = np.random.default_rng(13)
    x, own = rng.random((2_000, len(NUMERIC))), rng.integers(-1, 3, (2_000, 3))
    cx, codes = rng.random((6, len(NUMERIC))), rng.integers(0, 3, (6, 3))
    to = np.clip(cx + rng.normal(0, 0.01, cx.shape), 0, 1)
    lead = np.empty(len(x))
    before, after = kprototypes.nearest_coded(x, own, cx, codes, lead), kprototypes.nearest_coded(x, own, to, codes)
    far = lead > kprototypes.reach(cx, codes, to, codes)
    assert far.any() and (before != after).any() and (before == after)[far].all()
    assert kprototypes.reach(cx, codes, cx[:5], codes[:5]) == np.inf


@pytest.mark.parametrize("job", [reports.denormalize_events, reports.feature_table_job])
def test_facts_of_a_common_member_are_joined_in_several_parts(spark, sf001, monkeypatch, job):
    columns = job(spark, sf001).columns
    plain = sorted(map(repr, job(spark, sf001).collect()))
    monkeypatch.setattr("perilmart.operators.star.KEY_ROWS", 100)
    dealt = job(spark, sf001)
    assert "_part" in dealt._jdf.queryExecution().optimizedPlan().toString()
    assert dealt.columns == columns and sorted(map(repr, dealt.collect())) == plain


def test_texts_of_one_row_are_one_line_of_a_cluster():
    counts = kprototypes._Counts(2, 100, 1_000_000, np.zeros(2, "int64"))
    own = np.arange(100, 50_100)
    counts.add(own % 2, own, np.zeros(len(own), "uint8"))
    assert [c.tolist() for c in counts.lines()] == [[0, 1], [100, 101], [1, 1]]


def test_nearest_by_products_equals_nearest_by_differences():
    rng = np.random.default_rng(3)
    x, own = rng.random((4_000, len(NUMERIC))).round(1), rng.integers(-1, 3, (4_000, 5))
    x[rng.random(x.shape) < 0.1] = np.nan
    cx, codes = x[:9].copy(), own[:9].copy()
    cx[6], codes[6] = cx[2], codes[2]
    labels = np.where(own < 0, None, own.astype(object))
    assert (kprototypes.nearest_coded(x, own, cx, codes) == nearest(x, labels, cx, labels[[0, 1, 2, 3, 4, 5, 2, 7, 8]])[0]).all()


def test_seeds_are_the_distinct_rows_with_the_smallest_hashes_also_among_many_copies(spark):
    attrs = [*NUMERIC, *NOMINAL]
    for n, different in ((3_000, 3_000), (3_000, 4), (5, 5)):
        value = F.col("id") % different
        rows = spark.range(n).select(F.col("id").alias("event_key"), *(value.cast("double").alias(c) for c in NUMERIC), *(value.cast("string").alias(c) for c in NOMINAL))
        first = F.min("event_key").alias("first")
        all_ranked = rows.groupBy(*attrs).agg(first).select("first", F.xxhash64(F.lit(10), "first", *attrs).alias("hash")).collect()
        wanted = [r["first"] for r in sorted(all_ranked, key=lambda r: r["hash"])[:6]]
        picked = kprototypes.seed_rows(rows, 6, 10, tuple(NOMINAL)).collect()
        assert [r["_first"] for r in sorted(picked, key=lambda r: r["_h"])] == wanted


@pytest.mark.parametrize("few", [100_000, 0])
def test_rows_are_coded_by_lists_of_few_values_and_by_joins_with_many(spark, monkeypatch, few):
    monkeypatch.setattr(kprototypes, "_FEW", few)
    texts = [("b", None), ("a", "é"), (None, "it's"), ("b", "é"), ("b", "")]
    schema = ", ".join(["event_key long", *(f"{n} double" for n in NUMERIC), "city string", "province string"])
    prepared = spark.createDataFrame([(None if i == 4 else i, *[i / 4] * len(NUMERIC), *t) for i, t in enumerate(texts)], schema)
    joined, join = [], type(prepared).join

    def watched(rows, other, *how):
        joined.append(NUMERIC[0] in rows.columns)
        return join(rows, other, *how)

    monkeypatch.setattr(type(prepared), "join", watched)
    coded, dictionary, _ = kprototypes.code_rows(prepared, ("city", "province"))
    assert any(joined) == (few == 0)
    values = {r["code"]: (r["attribute"], r["value"]) for r in dictionary.collect()}
    rows = np.concatenate([kprototypes._unpack(c, 2) for c in coded.toArrow()["row"].cast("binary").chunks])
    found = {float(r["x"][0]): tuple(values.get(int(c), (j, None)) for j, c in enumerate(r["own"])) for r in rows}
    assert found == {i / 4: ((0, city), (1, province)) for i, (city, province) in enumerate(texts)}
    assert sorted(rows["common"].tolist()) == sorted([[1, 0], [0, 1], [0, 0], [1, 1], [1, 0]])
    assert len(set(rows["mark"].tolist())) == len(texts)
