"""Mining jobs over a mart: feature preparation, clustering reports, outliers
and disaster-type classification.

A clustering run prepares the feature rows once (imputed originals and their
scaled values side by side), writes them to the shared folder, fits the
model and keeps the run for the session, so the reports of one run (centroids,
members, error, sizes, profile, outliers) describe the same fit. A warehouse
whose files changed since is fitted anew.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.places import alias_rules
from ..operators.keys import spread
from ..plans.register import read_clean_register
from ..session import job_dir, written
from ..sources.tables import Mart, load_mart, province_aliases
from .features import (
    NOMINAL,
    NUMERIC,
    Preparation,
    denormalize,
    feature_table,
    learn_preparation,
    mining_rows,
    register_features,
)
from .kprototypes import Centroid, ClusterModel, assign, fit, seed_rows

ORIGINAL = "orig_"


def choose_k(rows: int, cap: int | None = None) -> int:
    """floor(sqrt(rows / 2)), at least 1, optionally capped."""
    k = max(1, math.isqrt(max(rows, 0) // 2))
    return min(k, cap) if cap else k


@dataclass
class ClusteringRun:
    preparation: Preparation
    prepared: DataFrame  # event_key, scaled numerics, nominals, orig_ numerics
    model: ClusterModel
    nominal: tuple[str, ...]

    def members(self) -> DataFrame:
        return self.model.assign(self.prepared)


_RUNS: dict[tuple, ClusteringRun] = {}


def prepare_rows(mart: Mart, with_summary: bool = False) -> tuple[Preparation, DataFrame, tuple[str, ...]]:
    nominal = tuple(NOMINAL) + (("summary",) if with_summary else ())
    # Fill values, ranges, seeds and rounds all start from these rows, so the six joins run once.
    rows = written(spread(mining_rows(feature_table(mart), ("summary",) if with_summary else ())), "mining-rows")
    prep = learn_preparation(rows, nominal)
    imputed = prep.impute(rows)
    with_originals = imputed.select("*", *[F.col(c).alias(ORIGINAL + c) for c in NUMERIC])
    both = prep.scale(with_originals, keep=tuple(ORIGINAL + c for c in NUMERIC))
    return prep, both, nominal


def _files_read(mart: Mart) -> int:
    """A number that changes when any file of the mart's tables does."""
    file = F.xxhash64(*(f"_metadata.{c}" for c in ("file_path", "file_size", "file_modification_time")))
    hashes = [table.select(file.alias("file")).distinct() for table in mart.tables().values()]
    return reduce(DataFrame.unionAll, hashes).agg(F.bit_xor("file")).first()[0]


def clustering_run(
    spark: SparkSession, root: str, with_summary: bool = False, k: int = 22, seed: int = 10, max_iter: int = 500
) -> ClusteringRun:
    mart = load_mart(spark, root)
    key = (spark.sparkContext.applicationId, root, _files_read(mart), with_summary, k, seed, max_iter)
    if key not in _RUNS:
        prep, both, nominal = prepare_rows(mart, with_summary)
        prepared = written(both, "prepared-rows")
        model = fit(prepared, k=k, seed=seed, max_iter=max_iter, nominal=nominal)
        _RUNS[key] = ClusteringRun(prep, prepared, model, nominal)
    return _RUNS[key]


@dataclass(frozen=True)
class StoredClusters:
    """What it takes to place rows that a fit never saw: its centroids, fill values and ranges."""

    preparation: Preparation
    centroids: list[Centroid]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one line of JSON text to the new folder ``path``."""
        spark.createDataFrame([(json.dumps(asdict(self)),)], "value string").coalesce(1).write.text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> StoredClusters:
        stored = json.loads(spark.read.text(path).first()[0])
        preparation = stored["preparation"] | {"nominal": tuple(stored["preparation"]["nominal"])}
        return StoredClusters(Preparation(**preparation), [Centroid(**c) for c in stored["centroids"]])

    def score(self, features: DataFrame) -> DataFrame:
        """``event_key``, ``cluster`` and ``distance`` of feature rows.

        Nulls are filled and numerics scaled by the values of the rows that the
        model was fitted to, so a row's result depends on that row alone, and
        scaled values may leave 0 to 1.
        """
        nominal = self.preparation.nominal
        rows = mining_rows(features, tuple(n for n in nominal if n not in NOMINAL))
        prepared = self.preparation.scale(self.preparation.impute(rows))
        return assign(prepared, self.centroids, nominal).select("event_key", "cluster", "distance")


def centroid_frame(spark: SparkSession, run: ClusteringRun) -> DataFrame:
    """cluster, size and the centroid attributes (k rows)."""
    fields = [T.StructField("cluster", T.IntegerType()), T.StructField("size", T.LongType())]
    fields += [T.StructField(c, T.DoubleType()) for c in NUMERIC]
    fields += [T.StructField(c, T.StringType()) for c in run.nominal]
    rows = [
        (i, size, *[c.numeric.get(n) for n in NUMERIC], *[c.nominal.get(n) for n in run.nominal])
        for i, (c, size) in enumerate(zip(run.model.centroids, run.model.sizes))
    ]
    return spark.createDataFrame(rows, T.StructType(fields))


def cluster_profile_frame(run: ClusteringRun) -> DataFrame:
    """Per cluster and overall (``all``): rows, means of the imputed numerics in
    original units and modes of the nominals (ties to the smallest)."""
    members = run.members()
    values = F.array(*(F.struct(F.lit(n).alias("a"), F.col(n).alias("s")) for n in NOMINAL))
    totals = [F.struct(F.lit(n).alias("a"), F.sum(ORIGINAL + n).alias("sd"), F.count(ORIGINAL + n).alias("cd")) for n in NUMERIC]
    # Rows are summed up and counted once by cluster; all data are the clusters together.
    sums = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.array(*totals).alias("totals"))
    nominal = members.select("cluster", F.inline(values)).groupBy("cluster", "a", "s").agg(F.count(F.lit(1)).alias("n"))
    counted = sums.select("cluster", "n", F.inline("totals")).unionByName(nominal, allowMissingColumns=True)
    name = F.explode(F.array(F.col("cluster").cast("string"), F.lit("all"))).alias("cluster")
    both = counted.select(name, "a", "s", "n", "sd", "cd").groupBy("cluster", "a", "s").agg(*(F.sum(c).alias(c) for c in ("n", "sd", "cd")))
    per_attr = both.groupBy("cluster", "a").agg(
        (F.sum("n")).alias("rows"),
        (F.try_divide(F.sum("sd"), F.sum("cd"))).alias("mean"),
        F.min_by("s", F.when(F.col("s").isNotNull(), F.struct((-F.col("n")).alias("n"), F.col("s")))).alias("mode"),
    )
    wide = per_attr.groupBy("cluster").agg(
        F.max("rows").alias("rows"),
        *[F.max(F.when(F.col("a") == n, F.col("mean"))).alias(n) for n in NUMERIC],
        *[F.max(F.when(F.col("a") == n, F.col("mode"))).alias(n) for n in NOMINAL],
    )
    return wide.select("cluster", F.col("rows").cast("long").alias("rows"), *NUMERIC, *NOMINAL)


def cluster_sizes_frame(members: DataFrame) -> DataFrame:
    """cluster, rows and whole-percent share (halves up) of all rows."""
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return sizes.select(
        "cluster", "rows", F.floor(F.col("rows") * 100 / total + F.lit(0.5)).cast("int").alias("pct")
    )


def global_outliers_frame(members: DataFrame, ratio: float = 0.25) -> DataFrame:
    """Members of clusters smaller than ``ratio`` times the mean cluster size."""
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    mean = F.avg("cluster_size").over(Window.partitionBy())
    small = sizes.withColumn("_mean", mean).filter(F.col("cluster_size") < F.lit(ratio) * F.col("_mean"))
    return members.join(F.broadcast(small.select("cluster", "cluster_size")), "cluster", "inner").select(
        "event_key", "cluster", "cluster_size"
    )


def contrast_frame(spark: SparkSession, profile: DataFrame) -> DataFrame:
    """The smallest cluster against all data, one row per attribute."""
    rows = profile.collect()
    overall = [r for r in rows if r["cluster"] == "all"][0]
    clusters = [r for r in rows if r["cluster"] != "all"]
    target = min(clusters, key=lambda r: (r["rows"], int(r["cluster"])))
    out = []
    for n in NUMERIC:
        cv, av = target[n], overall[n]
        ratio = None if av in (None, 0) or cv is None else cv / av
        out.append((n, "numeric", None if cv is None else repr(float(cv)), None if av is None else repr(float(av)), ratio, cv != av))
    for n in NOMINAL:
        cv, av = target[n], overall[n]
        out.append((n, "nominal", cv, av, None, cv != av))
    schema = "attribute string, kind string, cluster_value string, all_value string, ratio double, differs boolean"
    return spark.createDataFrame(out, schema)


def contextual_outliers_frame(mart: Mart, ratio: float = 9.0) -> DataFrame:
    """The Canadian city whose injury total exceeds ``ratio`` times the runner-up."""
    location = mart.location.filter(F.col("canada") & F.col("city").isNotNull()).select("location_key", "city")
    totals = (
        mart.fact.select("location_key", "injured")
        .filter(F.col("injured").isNotNull())
        .join(location, "location_key", "inner")
        .groupBy("city")
        .agg(F.sum("injured").alias("injured"))
    )
    top2 = totals.orderBy(F.desc("injured"), F.asc("city")).limit(2)
    pair = top2.agg(
        F.max_by("city", F.struct("injured", F.lit(0))).alias("city"),
        F.max("injured").alias("injured"),
        F.min("injured").alias("runner_up_injured"),
        F.count(F.lit(1)).alias("n"),
    )
    return pair.filter(
        (F.col("n") == 2) & (F.col("injured") > F.lit(ratio) * F.col("runner_up_injured"))
    ).select("city", "injured", "runner_up_injured")


# Jobs over a warehouse folder: (spark, folder) -> DataFrame.


def denormalize_events(spark: SparkSession, root: str) -> DataFrame:
    return denormalize(load_mart(spark, root))


def feature_table_job(spark: SparkSession, root: str) -> DataFrame:
    return feature_table(load_mart(spark, root))


def choose_k_job(spark: SparkSession, root: str) -> DataFrame:
    n = feature_table(load_mart(spark, root)).count()
    return spark.createDataFrame([(n, choose_k(n))], "rows long, k int")


def impute_features(spark: SparkSession, root: str) -> DataFrame:
    rows = mining_rows(feature_table(load_mart(spark, root)))
    return learn_preparation(rows).impute(rows)


def scale_features(spark: SparkSession, root: str) -> DataFrame:
    rows = mining_rows(feature_table(load_mart(spark, root)))
    prep = learn_preparation(rows)
    return prep.scale(prep.impute(rows))


def seed_centroids_job(spark: SparkSession, root: str) -> DataFrame:
    _, prepared, _ = prepare_rows(load_mart(spark, root))
    picked = seed_rows(prepared, 22, 10, tuple(NOMINAL))
    return picked.select(
        (F.row_number().over(Window.orderBy("_h", "_first")) - 1)
        .cast("int")
        .alias("seed_id"),
        *NUMERIC,
        *NOMINAL,
    )


def cluster_events(spark: SparkSession, root: str) -> DataFrame:
    return centroid_frame(spark, clustering_run(spark, root))


def cluster_events_with_summary(spark: SparkSession, root: str) -> DataFrame:
    return centroid_frame(spark, clustering_run(spark, root, with_summary=True))


def cluster_members(spark: SparkSession, root: str) -> DataFrame:
    return clustering_run(spark, root).members().select("event_key", "cluster", "distance")


def score_register_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every register event by the model fitted to the mart, stored and read back."""
    run = clustering_run(spark, root)
    path = f"{job_dir(spark, 'cluster-model')}/model"
    StoredClusters(run.preparation, run.model.centroids).save(spark, path)
    features = register_features(spread(read_clean_register(spark, root)), alias_rules(province_aliases(spark, root)))
    return StoredClusters.load(spark, path).score(features).withColumnRenamed("event_key", "source_row_id")


def cluster_sse(spark: SparkSession, root: str) -> DataFrame:
    run = clustering_run(spark, root)
    return run.members().agg(
        F.sum("distance").alias("sse"),
        F.lit(run.model.iterations).cast("int").alias("iterations"),
        F.lit(len(run.model.centroids)).cast("int").alias("clusters"),
    )


def cluster_profile(spark: SparkSession, root: str) -> DataFrame:
    return cluster_profile_frame(clustering_run(spark, root))


def cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    return cluster_sizes_frame(clustering_run(spark, root).members())


def global_outliers(spark: SparkSession, root: str) -> DataFrame:
    return global_outliers_frame(clustering_run(spark, root).members())


def contrast_outlier_cluster(spark: SparkSession, root: str) -> DataFrame:
    return contrast_frame(spark, cluster_profile_frame(clustering_run(spark, root)))


def contextual_outliers(spark: SparkSession, root: str) -> DataFrame:
    return contextual_outliers_frame(load_mart(spark, root))


# Reference SQL (DuckDB dialect) over the warehouse tables, used by the tests.

FEATURE_TABLE_SQL = """
SELECT f.event_key, f.fatalities, f.injured, f.evacuated,
       c.estimated_total_cost, c.normalized_total_cost, c.federal_payments, c.provincial_payments, c.insurance_payments,
       s.day AS start_day, s.week AS start_week, s.month AS start_month, s.year AS start_year,
       s.weekend AS start_weekend, s.season_canada AS start_season_canada,
       e.day AS end_day, e.week AS end_week, e.month AS end_month, e.year AS end_year,
       e.weekend AS end_weekend, e.season_canada AS end_season_canada,
       d.disaster_type, d.disaster_subgroup, d.disaster_group, d.disaster_category, d.magnitude, d.utility_people_affected,
       l.city, l.province, l.country, l.canada, m.summary
FROM fact_event f
JOIN dim_date s ON f.start_date_key = s.date_key
JOIN dim_date e ON f.end_date_key = e.date_key
JOIN dim_costs c ON f.cost_key = c.costs_key
JOIN dim_disaster d ON f.disaster_key = d.disaster_key
JOIN dim_location l ON f.location_key = l.location_key
JOIN dim_summary m ON f.summary_key = m.summary_key
"""
