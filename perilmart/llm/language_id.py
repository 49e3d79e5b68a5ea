"""Language of whole texts from character n-grams.

One to three characters in a row are hashed into a fixed number of features,
weighted by TF-IDF and scaled to length one. A sparse multinomial logistic
regression learns from a bounded sample of labelled texts with
follow-the-regularised-leader updates under elastic-net penalties; a
temperature fitted on texts kept apart from that makes its probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilmart.llm.labelled import balanced_sample, id_remainder

FEATURE_BITS = 14
#: Labelled texts of each language that training uses.
TEXTS_PER_LANGUAGE = 1000
UNKNOWN = "und"
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)
#: Characters hashed at once; a longer text is counted part by part.
_AT_ONCE = 1 << 20


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram of up to three characters occurs in the whole text."""
    total = np.zeros(1 << FEATURE_BITS, dtype=np.int64)
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    for at in range(0, len(points), _AT_ONCE):
        part = points[at : at + _AT_ONCE + 2]
        mixed = np.zeros(len(part), dtype=np.uint32)
        for n in range(3):
            mixed = (mixed[: len(part) - n] ^ part[n:]) * _FACTORS[n]
            mixed ^= mixed >> np.uint32(15)
            own = mixed[:_AT_ONCE]
            total += np.bincount(own >> np.uint32(32 - FEATURE_BITS), minlength=1 << FEATURE_BITS)
    return total


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def probabilities(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        scores = _scaled(counts, self.idf[features]) @ self.weights[features]
        return _softmax(scores / self.temperature)


def _scaled(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = np.log1p(counts) * idf
    return values / max(float(np.sqrt(values @ values)), 1e-12)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train(
    samples: list[tuple[str, np.ndarray, np.ndarray]], rounds: int = 4, rate: float = 0.5, smooth: float = 1.0, l1: float = 0.05, l2: float = 0.01
) -> LanguageModel:
    """Fit on (language, features, counts); every fifth sample only sets the temperature.

    Without samples the model knows no language.
    """
    languages = tuple(sorted({x[0] for x in samples}))
    seen = np.zeros(1 << FEATURE_BITS)
    for _, features, _ in samples:
        seen[features] += 1
    idf = np.log((1 + len(samples)) / (1 + seen)) + 1
    place = {language: i for i, language in enumerate(languages)}
    rows = [(place[language], features, _scaled(counts, idf[features])) for language, features, counts in samples]
    order = np.random.default_rng(7).permutation(len(rows))
    apart, learning = [rows[i] for i in order[::5]], [rows[i] for at, i in enumerate(order) if at % 5]

    pull, squares = np.zeros((2, 1 << FEATURE_BITS, len(languages)))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = pull[at]
        steps = (smooth + np.sqrt(squares[at])) / rate + l2
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / steps)

    for _ in range(rounds):
        for target, features, values in learning:
            current = weights(features)
            error = _softmax(values @ current)
            error[target] -= 1
            slope = values[:, None] * error
            pull[features] += slope - (np.sqrt(squares[features] + slope**2) - np.sqrt(squares[features])) / rate * current
            squares[features] += slope**2
    final = weights(slice(None))

    def surprise(temperature: float) -> float:
        return -sum(np.log(_softmax(values @ final[features] / temperature)[target] + 1e-12) for target, features, values in apart)

    return LanguageModel(languages, idf, final, min(np.geomspace(0.05, 5, 40), key=surprise) if apart else 1.0)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [ngram_counts(text) for text in batch.column(1).to_pylist()]
        used = [np.flatnonzero(x) for x in counts]
        packed = [[x.astype(np.int32).tobytes() for x in used], [c[x].astype(np.int32).tobytes() for c, x in zip(counts, used)]]
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.binary()) for x in packed)], ["label", "features", "counts"])


def fit(labelled: DataFrame, key: str, text: str, language: str, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from about ``per_language`` texts of each language. Only their n-gram counts reach the driver."""
    rows = balanced_sample(labelled.filter(F.col(text).isNotNull()), language, key, per_language)
    counted = rows.select(F.col(language).cast("string"), text).mapInArrow(_features, "label string, features binary, counts binary")
    return train(_ordered(counted))


def _ordered(counted: DataFrame) -> list[tuple[str, np.ndarray, np.ndarray]]:
    rows = sorted((x, bytes(f), bytes(c)) for x, f, c in counted.collect())
    return [(x, np.frombuffer(f, np.int32), np.frombuffer(c, np.int32)) for x, f, c in rows]


def _predicted(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            names, scores = [], []
            for text in batch.column(1).to_pylist():
                name, score = UNKNOWN, 0.0
                if text and model.languages and any(map(str.isalpha, text)):
                    counts = ngram_counts(text)
                    used = np.flatnonzero(counts)
                    chances = model.probabilities(used, counts[used])
                    name, score = model.languages[int(chances.argmax())], float(chances.max())
                names.append(name)
                scores.append(score)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return run


def predicted_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its probability) for every row.

    A null text or one without a letter is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(_predicted(shared), "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document of a corpus folder, learned from two thirds of its labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(docs.filter(id_remainder("doc_id", 3) != 1), "doc_id", "text", "lang")
    found = predicted_languages(docs, model)
    return found.select("doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")
