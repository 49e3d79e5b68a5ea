"""Concatenate documents' tokens and cut them into sequences of one length.

The first pass tokenizes every text once and writes its ids together with the
number of tokens that its task wrote before it. Prefix sums over the tasks'
totals then give every document its place in one long row of tokens, which the
second pass cuts at multiples of the sequence length. No document moves between
tasks, and only the last sequence can be short.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilmart.session import job_dir

#: Words, and stems of words, whose ids a process remembers (under 200 bytes each).
REMEMBERED_WORDS = 600_000
#: Marks that may end a word; the tokenizer codes them apart from a letter or digit before them.
CLOSING = ".,;:!?#$%&*)\"'"
TOKENIZER = "word_bpe_49k.json"


def _stem(word: str) -> str:
    """A word without the marks that end it, in lower case, or the whole word
    where the tokenizer might code these parts together.

    Its own lower case maps letters one by one, unlike Python's for sigma.
    """
    stem = word.rstrip(CLOSING).lower()
    return stem if stem.isalpha() and "\u03c3" not in stem and "\u03c2" not in stem else word


class WordIds:
    """Ids of words as packed bytes, remembered for the life of the process.

    Words that differ in case or in closing marks share the ids of their stem,
    which are the dear part. The first ``REMEMBERED_WORDS`` words and stems
    stay; others are coded anew in each batch that has them.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}
        self.stems: dict[str, bytes] = {}

    def _learn(self, parts: set[str]) -> None:
        """Code ``parts``: plain words many at once, told apart by the ids that end a word, others singly."""
        plain, rest = [x for x in parts if x.isalpha()], [x for x in parts if not x.isalpha()]
        rows = [plain[i : i + 500] for i in range(0, len(plain), 500)]
        for row, coded in zip(rows, self._coded([" ".join(row) for row in rows])):
            cuts = np.flatnonzero(self.ends[coded]) + 1
            if len(cuts) == len(row):
                self.stems.update(zip(row, (coded[a:b].tobytes() for a, b in zip([0, *cuts[:-1]], cuts))))
            else:
                rest += row
        self.stems.update(zip(rest, (coded.tobytes() for coded in self._coded(rest))))

    def _coded(self, texts: list[str]) -> Iterator[np.ndarray]:
        return (np.array(x.ids, dtype=self.kind) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def packed(self, texts: list[list[str]]) -> list[bytes]:
        split = {}
        for word in set().union(*texts).difference(self.known):
            stem = _stem(word)
            split[word] = stem, word[len(word.rstrip(CLOSING)) :] if stem is not word else ""
        self._learn({part for parts in split.values() for part in parts}.difference(self.stems))
        for word, (stem, marks) in split.items():
            self.known[word] = self.stems[stem] + self.stems[marks]
        ids = [b"".join(map(self.known.__getitem__, words)) for words in texts]
        for remembered in (self.known, self.stems):
            while len(remembered) > REMEMBERED_WORDS:
                remembered.popitem()
        return ids


@cache
def word_ids(path: str) -> WordIds:
    """One for all tasks that a process runs."""
    return WordIds(path)


def _tokenized(file: str, end_id: int):
    """Splits at spaces and line feeds only: this tokenizer never joins text
    across white space, so a text's ids are those of its words in a row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = word_ids(file if os.path.exists(file) else SparkFiles.get(os.path.basename(file)))
        end = np.array([end_id], dtype=ids.kind).tobytes()
        task, before = TaskContext.get().partitionId(), 0
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                packed = [x + end for x in ids.packed([(t or "").replace("\n", " ").split(" ") for t in batch.column(1).to_pylist()])]
                sizes = [len(x) // ids.kind.itemsize for x in packed]
                starts = list(accumulate(sizes, initial=before))
                before = starts.pop()
                columns = [pa.array([task] * len(sizes), pa.int64()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns, pa.array(packed, pa.binary())], ["id", "task", "before", "size", "ids"])

    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"]
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch, rows = whole.slice(at, 256), []
                for doc, first, size, ids in zip(*(c.to_pylist() for c in batch.columns)):
                    tokens = np.frombuffer(ids, dtype=f"<u{len(ids) // size}").astype("<u4")
                    cuts = [0, *range(length - first % length, size, length), size]
                    for a, b in zip(cuts[:-1], cuts[1:]):
                        rows.append((doc, a, b - a, size, (first + a) // length, (first + a) % length, tokens[a:b].tobytes()))
                kinds = [pa.int64()] * 6 + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)

    return run


def packed_sequences(
    docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", length: int = 4096, end_id: int = 2
) -> DataFrame:
    """One row for each piece of a document: ``doc_id``, ``start`` (the
    document's tokens before it), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` (its place in the sequence) and ``tokens``, the ids as
    little-endian 32-bit numbers.

    Every document ends with ``end_id``; a null or empty text is only that.
    Repeated rows are packed as often as they come. ``tokenizer`` is the path
    of a tokenizer file that every executor can read, or the name of one handed
    out with ``SparkContext.addFile``.
    """
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "token-ids")
    source = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    source.mapInArrow(_tokenized(tokenizer, end_id), "id long, task long, before long, size long, ids binary").write.parquet(folder)
    coded = spark.read.parquet(folder)
    totals = sorted(coded.groupBy("task").agg(F.sum("size")).collect())
    starts = accumulate((n for _, n in totals), initial=0)
    places = spark.createDataFrame([(task, start) for (task, _), start in zip(totals, starts)], "task long, start long")
    placed = coded.join(F.broadcast(places), "task").select("id", F.col("start") + F.col("before"), "size", "ids")
    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"
    return placed.mapInArrow(_cut(length), schema)


def document_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where every document of a corpus folder lies in the packed sequences.

    ``tokenizers`` is the folder of tokenizer files, by default ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = packed_sequences(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
