"""Toxic texts told by how well their words compress.

Two zstandard dictionaries are trained: one on ordinary texts, one on toxic texts
without the words that ordinary ones use as well or that only one text has. Every window (a word with the
blanks around it) is compressed with both, followed by a filler that both
dictionaries hold, so that even a short window is coded by matches. It counts as toxic if the toxic dictionary
covers it in few bytes and the ordinary one needs clearly more; both limits are
calibrated on labelled texts, as is the probability that a text with so many
toxic windows is toxic.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilmart.llm.labelled import balanced_sample, id_remainder

#: Labelled texts of each kind that training uses.
TEXTS_PER_LABEL = 1500
#: Toxic texts that a telling word is in at least, and how many times its share of ordinary texts its share of toxic ones must be.
TELLING_TEXTS, TELLING_RATIO = 2, 20
#: Toxic windows of a text beyond which more make no difference.
MOST_WINDOWS = 4
#: Words whose verdict a process remembers.
REMEMBERED_WORDS = 500_000
_FILLER = bytes(range(128, 256))


def _window(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode("utf-8", "replace")


def _core(token: str) -> str:
    """A token without the marks around its letters and digits."""
    start, end = 0, len(token)
    while start < end and not token[start].isalnum():
        start += 1
    while start < end and not token[end - 1].isalnum():
        end -= 1
    return token[start:end]


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the samples themselves where there are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples, level=3).as_bytes()
    except zstandard.ZstdError:
        return b"".join(dict.fromkeys(samples))[:size].ljust(8, b" ")


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    most_bytes: int = 0
    least_gain: int = 1
    chances: tuple[float, ...] = (0.0,) * (MOST_WINDOWS + 1)

    def __getstate__(self) -> dict:
        return {name: self.__dict__[name] for name in self.__dataclass_fields__}

    @cached_property
    def _compressors(self) -> tuple[zstandard.ZstdCompressor, ...]:
        plain = zstandard.ZstdCompressionParameters.from_level(
            3,
            source_size=300,
            dict_size=20_000,
            strategy=zstandard.STRATEGY_GREEDY,
            min_match=4,
            search_log=4,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=False,
            write_checksum=False,
            write_dict_id=False,
        )
        contents = [zstandard.ZstdCompressionDict(x + _FILLER, dict_type=zstandard.DICT_TYPE_RAWCONTENT) for x in (self.ordinary, self.toxic)]
        for content in contents:
            content.precompute_compress(compression_params=plain)
        return tuple(zstandard.ZstdCompressor(dict_data=x, compression_params=plain) for x in contents)

    @cached_property
    def _remembered(self) -> dict[str, bool]:
        return _verdicts(self)

    def lengths(self, word: str) -> tuple[int, int]:
        window = _window([word]) + _FILLER
        return tuple(len(x.compress(window)) for x in self._compressors)

    def is_toxic(self, token: str) -> bool:
        known = self._remembered.get(token)
        if known is None:
            word = _core(token)
            ordinary, toxic = self.lengths(word) if word else (0, 1)
            known = toxic <= self.most_bytes and ordinary - toxic >= self.least_gain
            if len(self._remembered) < REMEMBERED_WORDS:
                self._remembered[token] = known
        return known

    def score(self, text: str) -> float:
        return self.chances[min(sum(map(self.is_toxic, text.lower().split())), MOST_WINDOWS)]


@cache
def _verdicts(model: ToxicityModel) -> dict[str, bool]:
    """What a process remembers of a model's windows, for all its tasks."""
    return {}


def train(samples: list[tuple[int, list[str]]], prior: float) -> ToxicityModel:
    """Fit on (label, different tokens of a text); ``prior`` is the share of toxic texts.

    If one label is missing, every text gets the prior as its score.
    """
    texts = {label: [sorted({_core(t) for t in tokens} - {""}) for kind, tokens in samples if kind == label] for label in (0, 1)}
    if not texts[0] or not texts[1]:
        return ToxicityModel(b" " * 8, b" " * 8, chances=(prior,) * (MOST_WINDOWS + 1))
    found = {label: Counter(word for words in texts[label] for word in words) for label in (0, 1)}
    share = lambda word, label: found[label][word] / len(texts[label])
    telling = {w for w, n in found[1].items() if n >= TELLING_TEXTS and share(w, 1) >= TELLING_RATIO * share(w, 0)}
    toxic = [[w for w in words if w in telling] for words in texts[1]]
    plain = ToxicityModel(
        _dictionary([_window(words[i : i + 20]) for words in texts[0] for i in range(0, len(words), 20)], 16_384),
        _dictionary([_window(words) for words in toxic if words] or [b"-"], 16_384),
    )
    lengths = {word: plain.lengths(word) for word in found[0] | found[1]}
    counted = {label: [[lengths[w] for w in words] for words in texts[label]] for label in (0, 1)}

    def rates(most: int, gain: int) -> list[tuple[float, float]]:
        """For each number of toxic windows, the share of ordinary and of toxic texts that have it."""
        tally = {label: Counter(min(sum(t <= most and o - t >= gain for o, t in text), MOST_WINDOWS) for text in counted[label]) for label in (0, 1)}
        return [tuple((tally[label][k] + 0.5) / (len(counted[label]) + 0.5 * (MOST_WINDOWS + 1)) for label in (0, 1)) for k in range(MOST_WINDOWS + 1)]

    def information(limits: tuple[int, int]) -> float:
        return sum(o * math.log(o / (o + t)) + t * math.log(t / (o + t)) for o, t in rates(*limits))

    shortest = min(t for _, t in lengths.values())
    best = max(((shortest + more, gain) for more in range(8) for gain in range(1, 7)), key=information)
    chances = [prior * t / (prior * t + (1 - prior) * o) for o, t in rates(*best)]
    return ToxicityModel(plain.ordinary, plain.toxic, *best, tuple(max(chances[: k + 1]) for k in range(MOST_WINDOWS + 1)))


def fit(labelled: DataFrame, key: str, text: str, label: str, per_label: int = TEXTS_PER_LABEL) -> ToxicityModel:
    """Learn from about ``per_label`` texts of each label (1 is toxic). Texts without a label are left out."""
    rows = labelled.filter(F.col(text).isNotNull())
    tokens = F.array_sort(F.array_distinct(F.split(F.lower(text), r"\s+")))
    samples = balanced_sample(rows, label, key, per_label).select(F.col(label).cast("int"), tokens).collect()
    prior = rows.agg(F.avg(F.col(label).cast("double"))).first()[0] or 0.0
    return train(sorted((label, list(words)) for label, words in samples), prior)


def _scored(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(text or "") for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return run


def toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, the probability that the text is toxic, for every row. Null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(_scored(shared), "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of a corpus folder, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").filter(id_remainder("doc_id", 5) != 0)
    found = toxicity(docs, fit(docs.join(labels, "doc_id"), "doc_id", "text", "toxic"))
    return found.select("doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
