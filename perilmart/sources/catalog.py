"""Declaring and publishing a mart in the session catalog.

``create_mart`` registers a database and the eight star tables as Parquet
tables over a folder, with the library's explicit schemas, so SQL users can
query a staged mart by name. Key constraints are not declared: Spark does not
enforce them, so the mart is checked by the key audits instead.

``publish_mart`` writes a mart's tables into a database. The two that grow with
every event, facts and summaries, are cut into buckets by summary key, so joining
them moves neither.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..session import job_dir
from .tables import Mart, load_mart

STAR_TABLES = {
    "date": S.DIM_DATE,
    "location": S.DIM_LOCATION,
    "disaster": S.DIM_DISASTER,
    "summary": S.DIM_SUMMARY,
    "costs": S.DIM_COSTS,
    "population_statistics": S.DIM_POPULATION,
    "weather_info": S.DIM_WEATHER,
    "fact_table": S.FACT,
}


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_mart(spark: SparkSession, database: str, location: str) -> list[str]:
    """Declare ``database`` and its eight tables over ``location/<table>``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for table, schema in STAR_TABLES.items():
        path = os.path.join(location, table)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({_ddl(schema)}) USING parquet LOCATION '{path}'"
        )
        names.append(f"{database}.{table}")
    return names


def publish_mart(mart: Mart, database: str, folder: str, buckets: int | None = None) -> None:
    """Write the mart's eight tables to ``folder`` (new) and put them in place of those that ``database`` has.

    ``buckets`` is by default the session's number of shuffle partitions. Facts
    without a summary key all belong to one bucket, so many tasks write it.
    """
    spark = mart.fact.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dims = [mart.date, mart.location, mart.disaster, mart.summary, mart.costs, mart.population, mart.weather]
    for name, rows in zip(STAR_TABLES, [*dims, mart.fact]):
        if "summary_key" in rows.columns:
            where = F.coalesce("summary_key", F.xxhash64(*rows.columns))
            writer = rows.repartition(buckets, where).write.bucketBy(buckets, "summary_key").sortBy("summary_key")
        else:
            writer = rows.write
        writer.option("path", os.path.join(folder, name)).mode("overwrite").saveAsTable(f"`{database}`.`{name}`")


def commented_events(spark: SparkSession, database: str) -> DataFrame:
    """Every published fact with its summary, by a join that moves neither table."""
    facts, summaries = spark.table(f"{database}.fact_table"), spark.table(f"{database}.summary")
    return facts.join(summaries, "summary_key").select(
        "event_key", "summary_key", *S.MEASURE_COLUMNS, "summary", "keyword1", "keyword2", "keyword3"
    )


def publish_warehouse_mart(spark: SparkSession, root: str) -> DataFrame:
    """Publish the mart of a warehouse folder as database ``event_mart``; its events with their comments."""
    publish_mart(load_mart(spark, root), "event_mart", job_dir(spark, "published"))
    return commented_events(spark, "event_mart")


# Reference SQL (DuckDB dialect) over the warehouse tables, used by the tests.

COMMENTED_EVENTS_SQL = """
SELECT event_key, summary_key, fatalities, injured, evacuated, summary, keyword1, keyword2, keyword3
FROM fact_event JOIN dim_summary USING (summary_key)
"""
