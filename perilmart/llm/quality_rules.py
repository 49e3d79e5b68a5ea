"""Text quality from a sparse ensemble of readable rules.

Shallow trees over text statistics are grown on labelled texts. Every path from
a root is a rule, a conjunction of comparisons; a lasso logistic regression
keeps the few rules that help and weighs them. The result is one Spark column
expression, so scoring runs no model code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perilmart.llm.labelled import id_remainder
from perilmart.llm.quality_votes import measure
from perilmart.session import job_dir

#: Inputs of the rules, as SQL over the statistics of a text.
FEATURES = {
    "words": "ln(1 + n_words)",
    "word_length": "try_divide(word_chars, n_words)",
    "symbols": "try_divide(n_symbols, n_words)",
    "exclamations": "try_divide(n_exclamations, n_words)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "line_words": "ln(1 + try_divide(n_words, n_lines))",
}
#: A condition is (feature, whether above the limit, limit); a rule is a set of them.
Rule = frozenset[tuple[str, bool, float]]


def features() -> list[Column]:
    return [F.coalesce(F.expr(value).cast("double"), F.lit(0.0)).alias(name) for name, value in FEATURES.items()]


def holds(rule: Rule) -> Column:
    met = F.lit(True)
    for name, above, limit in sorted(rule):
        met = met & (F.col(name) > limit if above else F.col(name) <= limit)
    return met.cast("double")


def _paths(node, names: list[str], so_far: Rule = frozenset()) -> set[Rule]:
    """Conditions on the way to each node below the root of a fitted tree."""
    if node.getClass().getSimpleName() == "LeafNode":
        return {so_far} - {frozenset()}
    name, limit = names[node.split().featureIndex()], node.split().threshold()
    below, above = so_far | {(name, False, limit)}, so_far | {(name, True, limit)}
    return ({so_far} - {frozenset()}) | _paths(node.leftChild(), names, below) | _paths(node.rightChild(), names, above)


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def probability(self) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights:
            total = total + weight * holds(rule)
        return 1.0 / (1.0 + F.exp(-total))


def fit(labelled: DataFrame, label: str, trees: int = 12, depth: int = 3, penalty: float = 0.001) -> RuleEnsemble:
    """Learn from ``labelled``, which has the columns of ``features`` and a label of 0 or 1.

    With one label only, or none, the ensemble has no rules and gives that label's share.
    """
    names = list(FEATURES)
    rows = labelled.filter(F.col(label).isNotNull()).withColumn("target", F.col(label).cast("double"))
    total, good = rows.agg(F.count("*"), F.sum("target")).first()
    if not total or good in (0, total):
        return RuleEnsemble(9.0 if good else -9.0, ())
    forest = RandomForestClassifier(labelCol="target", featuresCol="inputs", numTrees=trees, maxDepth=depth, seed=3, featureSubsetStrategy="0.5")
    grown = forest.fit(VectorAssembler(inputCols=names, outputCol="inputs").transform(rows.select("target", *names)))
    rules = sorted(set().union(*(_paths(tree._call_java("rootNode"), names) for tree in grown.trees)), key=sorted)
    if not rules:
        return RuleEnsemble(0.0, ())
    checked = rows.select("target", *(holds(rule).alias(f"rule{i}") for i, rule in enumerate(rules)))
    inputs = VectorAssembler(inputCols=[f"rule{i}" for i in range(len(rules))], outputCol="inputs").transform(checked).select("target", "inputs")
    lasso = LogisticRegression(labelCol="target", featuresCol="inputs", elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(inputs)
    return RuleEnsemble(lasso.intercept, tuple((rule, float(w)) for rule, w in zip(rules, lasso.coefficients) if abs(w) > 1e-9))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of a corpus folder, learned from four fifths of the labelled ones.

    A null text counts as empty. The statistics are written once and used to
    learn and to score.
    """
    saved = job_dir(spark, "quality-statistics")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    measure(docs).select("doc_id", *features()).write.parquet(saved)
    rows = spark.read.parquet(saved)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    model = fit(rows.join(labels.filter(id_remainder("doc_id", 5) != 0), "doc_id"), "quality")
    scored = rows.withColumn("score", model.probability())
    return scored.select("doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
