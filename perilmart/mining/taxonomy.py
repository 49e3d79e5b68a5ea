"""Placing events in the disaster taxonomy, level by level.

One random forest learns the full path of an event. The chance of a category is
that of all paths in it, so each level's choice comes from the same model: the
likeliest category, then the likeliest group within it, and so on. A predicted
path therefore always exists.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keys import spread
from ..session import written
from ..sources.tables import load_mart
from .classify import NOMINAL_INPUTS, NUMERIC_INPUTS, split, train
from .features import feature_table, mining_rows

LEVELS = ["category", "group", "subgroup", "type"]
_COLUMNS = [f"disaster_{level}" for level in LEVELS]


def descend(chances: np.ndarray, paths: list[list[str]]) -> np.ndarray:
    """The path chosen for each row of ``chances``: at each level the likeliest value among those left, ties to the first in order."""
    left = np.ones(chances.shape, bool)
    for level in range(len(LEVELS)):
        values, member = np.unique([path[level] for path in paths], return_inverse=True)
        totals = np.full((len(chances), len(values)), -1.0)
        for v in range(len(values)):
            open_ = left & (member == v)
            totals[:, v] = np.where(open_.any(axis=1), (chances * open_).sum(axis=1), -1.0)
        left &= member == totals.argmax(axis=1)[:, None]
    return left.argmax(axis=1)


def predict_paths(train_rows: DataFrame, test_rows: DataFrame) -> DataFrame:
    """``event_key`` with the four actual and the four predicted values of each test row."""
    path = F.to_json(F.array(*_COLUMNS)).alias("path")
    model = train(train_rows.select("*", path), label="path")
    paths = [json.loads(x) for x in model.stages[len(NOMINAL_INPUTS)].labels]

    @F.pandas_udf("int")
    def chosen(chances: pd.Series) -> pd.Series:
        return pd.Series(descend(np.stack(chances.to_numpy()), paths) if len(chances) else [], dtype="int32")

    scored = model.transform(test_rows.fillna(0.0, subset=NUMERIC_INPUTS))
    known = F.array(*(F.struct(*(F.lit(v).alias(f"predicted_{level}") for level, v in zip(LEVELS, p))) for p in paths))
    actual = [F.col(c).alias(f"actual_{level}") for level, c in zip(LEVELS, _COLUMNS)]
    return scored.select("event_key", *actual, F.get(known, chosen(vector_to_array("probability"))).alias("p")).select("event_key", *(f"actual_{x}" for x in LEVELS), "p.*")


def accuracy_by_level(train_rows: DataFrame, predictions: DataFrame) -> DataFrame:
    """``level``, ``accuracy`` and ``majority_rate``, the accuracy of always naming the level's most frequent training value."""
    counts = train_rows.select(F.inline(F.array(*(F.struct(F.lit(x).alias("level"), F.col(c).alias("value")) for x, c in zip(LEVELS, _COLUMNS)))))
    frequent = counts.groupBy("level", "value").count().groupBy("level").agg(F.min_by("value", F.struct(-F.col("count"), "value")).alias("frequent"))
    pairs = F.array(*(F.struct(F.lit(x).alias("level"), F.col(f"actual_{x}").alias("actual"), F.col(f"predicted_{x}").alias("predicted")) for x in LEVELS))
    share = lambda right: F.avg(right.cast("double"))
    return (
        predictions.select(F.inline(pairs)).join(frequent, "level").groupBy("level")
        .agg(share(F.col("actual") == F.col("predicted")).alias("accuracy"), share(F.col("actual") == F.col("frequent")).alias("majority_rate"))
    )


def classify_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    """Full taxonomy paths of the events held out; the accuracy by level is written to the shared folder."""
    rows = written(spread(mining_rows(feature_table(load_mart(spark, root)).dropna(subset=_COLUMNS))), "labelled-rows")
    train_rows, test_rows = split(rows)
    predictions = written(predict_paths(train_rows, test_rows), "taxonomy-paths")
    written(accuracy_by_level(train_rows, predictions), "taxonomy-accuracy")
    return predictions
