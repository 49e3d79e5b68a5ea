"""Disaster-type classification with MLlib.

The label is ``disaster_type``; the other taxonomy levels give it away and are
left out, as are ``city`` and ``summary`` (too many distinct values for a
tree's bins). Rows whose ``event_key`` is divisible by 5 are held out. The
model is a random forest over indexed nominals and raw numerics; training,
prediction and scoring run as distributed MLlib stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keys import spread
from ..session import written
from ..sources.tables import load_mart
from .features import NUMERIC, feature_table, mining_rows

LABEL = "disaster_type"
LEFT_OUT = {"disaster_type", "disaster_subgroup", "disaster_group", "disaster_category", "city", "summary"}
NOMINAL_INPUTS = [
    "start_weekend",
    "start_season_canada",
    "end_weekend",
    "end_season_canada",
    "province",
    "country",
    "canada",
]
NUMERIC_INPUTS = [c for c in NUMERIC if c not in LEFT_OUT]


def labelled_rows(features: DataFrame) -> DataFrame:
    return mining_rows(features).filter(F.col(LABEL).isNotNull())


def split(rows: DataFrame, modulus: int = 5) -> tuple[DataFrame, DataFrame]:
    test = F.col("event_key") % modulus == 0
    return rows.filter(~test), rows.filter(test)


def train(train_rows: DataFrame, seed: int = 10, label: str = LABEL) -> PipelineModel:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in NOMINAL_INPUTS
    ]
    target = StringIndexer(inputCol=label, outputCol="label", stringOrderType="frequencyDesc")
    filled = train_rows.fillna(0.0, subset=NUMERIC_INPUTS)
    assembler = VectorAssembler(
        inputCols=[f"{c}_ix" for c in NOMINAL_INPUTS] + NUMERIC_INPUTS, outputCol="features", handleInvalid="keep"
    )
    prepared = Pipeline(stages=[*indexers, target, assembler]).fit(filled)
    categories = max(len(indexer.labels) for indexer in prepared.stages[: len(indexers)])
    forest = RandomForestClassifier(
        labelCol="label", featuresCol="features", numTrees=20, maxDepth=8, maxBins=max(64, categories + 1), seed=seed
    )
    return PipelineModel([*prepared.stages, forest.fit(prepared.transform(filled))])


def predict(model, rows: DataFrame) -> DataFrame:
    labels = model.stages[len(NOMINAL_INPUTS)].labels
    scored = model.transform(rows.fillna(0.0, subset=NUMERIC_INPUTS))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return to_label.transform(scored).select("event_key", F.col(LABEL).alias("actual"), "predicted")


def accuracy_report(train_rows: DataFrame, predictions: DataFrame) -> DataFrame:
    """test_rows, correct, accuracy and the majority-class rate of the test rows."""
    top = (
        train_rows.groupBy(LABEL)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc(LABEL))
        .first()
    )
    majority = F.lit(top[LABEL] if top else None)
    right = F.count_if(F.col("predicted") == F.col("actual"))
    return predictions.agg(
        F.count(F.lit(1)).alias("test_rows"),
        right.alias("correct"),
        (right / F.count(F.lit(1))).alias("accuracy"),
        (F.count_if(F.col("actual") == majority) / F.count(F.lit(1))).alias("majority_rate"),
    )


def classify_disaster_type(spark: SparkSession, root: str) -> DataFrame:
    rows = written(spread(labelled_rows(feature_table(load_mart(spark, root)))), "labelled-rows")
    train_rows, test_rows = split(rows)
    return predict(train(train_rows), test_rows)


def disaster_type_accuracy(spark: SparkSession, root: str) -> DataFrame:
    rows = written(spread(labelled_rows(feature_table(load_mart(spark, root)))), "labelled-rows")
    train_rows, test_rows = split(rows)
    return accuracy_report(train_rows, predict(train(train_rows), test_rows))
