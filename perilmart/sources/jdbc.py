"""Relational-database connector for the mart: bulk write and keyed read-back.

Tables are written with Spark's JDBC writer in parallel batches (one
connection per partition) and read back partitioned on their integer key
range, so neither direction funnels rows through one connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import Mart


def write_mart(mart: Mart, url: str, properties: dict[str, str], mode: str = "append", batch_size: int = 10_000) -> None:
    """Write the seven dimensions, then the fact, to ``url``."""
    options = {**properties, "batchsize": str(batch_size)}
    for name, df in mart.tables().items():
        if name == "fact_event":
            continue
        df.write.mode(mode).jdbc(url, name, properties=options)
    mart.fact.write.mode(mode).jdbc(url, "fact_event", properties=options)


def read_keys(
    spark: SparkSession, url: str, table: str, key: str, properties: dict[str, str], partitions: int = 8
) -> DataFrame:
    """Read a dimension's keys back, split into ``partitions`` key ranges."""
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=properties)
        .select(F.col("lo").cast("long"), F.col("hi").cast("long"))
        .first()
    )
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=properties).select(key)
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=bounds[0],
        upperBound=bounds[1] + 1,
        numPartitions=partitions,
        properties=properties,
    ).select(key)
