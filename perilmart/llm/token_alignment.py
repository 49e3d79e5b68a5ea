"""Aligning the tokens of two tokenizers, and counting which tokens correspond.

Both tokenizers cut the same bytes. Where a token of each ends at one byte, the
two are linked, and the tokens since the last such byte form a group. How often
the corpus links two tokens needs a count for each pair that occurs. Those counts
are one dense vector: a minimal perfect hash of the distinct pairs says where a
pair's count lies, tasks add their vectors up in a tree, and a second pass over
the documents looks the totals up.

Of two tokens that end together one ends with the other, so the vocabularies
alone bound the number of pairs: by the sum of the tokens' lengths, under a
million, however large the corpus. That is why their keys, hash and counts may go
to the driver and to every task.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilmart.session import written

RANKS, BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"
#: How the byte-level tokenizer splits text before it joins bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts take the slower of two programs for the same tokenizer; the faster one fails on a million blanks in a row.
LONG_TEXT = 200_000
#: Bytes of texts, and of links, that a task works on at once.
_TEXTS, _LINKS = 1 << 18, 1 << 21


class Tokenizers:
    """Both tokenizers, with the bytes and the decimal id of every token. ``folder`` must be readable by every executor."""

    def __init__(self, folder: str):
        import sentencepiece
        import tiktoken

        self.folder = folder
        with open(os.path.join(folder, RANKS), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_TOKENIZER))
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.a_bytes[rank] = token
        ids = range(self.pieces.get_piece_size())
        plain = lambda piece: piece.replace("▁", " ").encode()
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if self.pieces.is_byte(i) else plain(p) for i in ids for p in [self.pieces.id_to_piece(i)]]

    @cached_property
    def slow(self):
        """Loaded only where a long text needs it."""
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        found = Tokenizer.from_file(os.path.join(self.folder, BYTE_TOKENIZER))
        found.encode_special_tokens = True
        return found

    def a_ids(self, text: str) -> list[int]:
        if len(text) <= LONG_TEXT:
            return self.fast.encode_ordinary(text)
        return self.slow.encode(text, add_special_tokens=False).ids

    def b_ids(self, texts: list[str]) -> list[list[int]]:
        return self.pieces.encode(texts, num_threads=1)


@cache
def tokenizers(folder: str) -> Tokenizers:
    """One for all tasks that a process runs."""
    return Tokenizers(folder)


class Aligner:
    """Groups and links of texts whose tokens give back every byte."""

    def __init__(self, both: Tokenizers):
        self.both = both
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in table]) for table in (both.a_bytes, both.b_bytes))
        # Tokens as they are listed: within a side, at the end of one, then the same for the other side.
        self.listed = [f"{i}{mark}".encode() for n, marks in ((len(self.a_sizes), ",|"), (len(self.b_sizes), ",;")) for mark in marks for i in range(n)]

    def align(self, text: str | None, b_ids: list[int]) -> tuple[int, int, np.ndarray, str]:
        """(tokens of a, tokens of b, linked pairs as a * (number of b ids) + b, digest of the groups)."""
        nothing = 0, 0, np.zeros(0, "int64"), ""
        if not text:
            return nothing
        a_ids, whole = self.both.a_ids(" " + text), b" " + text.encode()
        if b"".join(map(self.both.a_bytes.__getitem__, a_ids)) != whole or b"".join(map(self.both.b_bytes.__getitem__, b_ids)) != whole:
            return nothing
        a, b = np.array(a_ids), np.array(b_ids)
        a_ends, b_ends = self.a_sizes[a].cumsum(), self.b_sizes[b].cumsum()
        at = np.searchsorted(b_ends, a_ends)
        a_last = b_ends[at] == a_ends
        b_last = np.zeros(len(b), bool)
        b_last[at[a_last]] = True
        # A group lists its tokens of a, then those of b: each goes after all of its side and the other side's earlier groups.
        a_groups, b_groups = a_last.cumsum() - a_last, b_last.cumsum() - b_last
        before_a = np.concatenate([[0], np.flatnonzero(b_last) + 1])[a_groups]
        before_b = (np.flatnonzero(a_last) + 1)[b_groups]
        order = np.empty(len(a) + len(b), "int64")
        order[np.arange(len(a)) + before_a] = a + a_last * len(self.a_sizes)
        order[np.arange(len(b)) + before_b] = b + b_last * len(self.b_sizes) + 2 * len(self.a_sizes)
        listed = b"".join(map(self.listed.__getitem__, order.tolist()))[:-1]
        return len(a), len(b), a[a_last] * len(self.b_sizes) + b[b_last], hashlib.sha256(listed).hexdigest()


@cache
def aligner(folder: str) -> Aligner:
    return Aligner(tokenizers(folder))


_ALIGNED = "doc_id long, n_a long, n_b long, groups_sha256 string, links binary"


def _parts(batches: Iterator[pa.RecordBatch], column: str, most: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The batches in slices, each with about ``most`` bytes of a column or one row, and those bytes by row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype("int64")
        starts = np.flatnonzero(np.diff((sizes.cumsum() - sizes) // most, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(sizes)]):
            yield batch.slice(start, end - start), sizes[start:end]


def _aligned(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = aligner(folder)
        for part, _ in _parts(batches, "text", _TEXTS):
            texts = part.column("text").to_pylist()
            pieces = one.both.b_ids([x or "" for x in texts])
            rows = [(*found[:2], found[3], found[2].astype("<u4").tobytes()) for found in map(one.align, texts, pieces)]
            n_a, n_b, digests, links = zip(*rows)
            columns = [part.column("doc_id"), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(digests), pa.array(links, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "groups_sha256", "links"])

    return run


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit hashes of numbers, another for each ``seed``."""
    with np.errstate(over="ignore"):
        x = keys.astype("uint64") + np.uint64(0x9E3779B97F4A7C15) * np.uint64(seed + 1)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class PerfectHash:
    """A one-to-one map of n distinct keys onto 0 to n - 1.

    Keys are hashed to the places of a bit table twice their number. Those alone
    in their place are settled; the others go on to the next, smaller table. A
    key's number is that of its bit among all bits set. Other keys than the given
    ones get some number too, which ``keys`` tells.
    """

    tables: list[np.ndarray]
    keys: np.ndarray

    @staticmethod
    def build(keys: np.ndarray) -> PerfectHash:
        tables, left, settled = [], keys, 0
        while len(left):
            places = (_mixed(left, len(tables)) % np.uint64(2 * len(left))).astype("int64")
            alone = np.bincount(places, minlength=2 * len(left)) == 1
            # Per place: the number of its key, or -1.
            tables.append(np.where(alone, settled + alone.cumsum() - 1, -1).astype("int32"))
            settled, left = settled + int(alone.sum()), left[~alone[places]]
        stored = PerfectHash(tables, np.zeros(len(keys), "int64"))
        stored.keys[stored._numbers(keys)] = keys
        return stored

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1)
        for seed, table in enumerate(self.tables):
            open_ = np.flatnonzero(found < 0)
            if not len(open_):
                break
            found[open_] = table[(_mixed(keys[open_], seed) % np.uint64(len(table))).astype("int64")]
        return found

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of keys, all of which must be among those given."""
        found = self._numbers(keys)
        if len(keys) and not (len(self.keys) and (self.keys[found] == keys).all()):
            raise KeyError("a key that the hash was not built for")
        return found


def _links(part: pa.RecordBatch) -> np.ndarray:
    """The links of all rows, one after another."""
    return np.frombuffer(b"".join(part.column("links").to_pylist()), "<u4")


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(0, "<u4")
    for part, _ in _parts(batches, "links", _LINKS):
        seen = np.union1d(seen, _links(part))
    yield pa.RecordBatch.from_arrays([pa.array(seen.astype("int64"))], ["pair"])


def pair_counts(aligned: DataFrame) -> tuple[PerfectHash, np.ndarray]:
    """A hash of all linked pairs, and how many links hold each."""
    pairs = aligned.select("links").mapInArrow(_distinct, "pair long").distinct().toArrow().column("pair").to_numpy()
    hashed = aligned.sparkSession.sparkContext.broadcast(PerfectHash.build(np.sort(pairs)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(hashed.value.keys), "int64")
        for part, _ in _parts(batches, "links", _LINKS):
            total += np.bincount(hashed.value.numbers(_links(part)), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])

    vectors = aligned.select("links").mapInArrow(count, "counts binary").rdd.map(lambda r: np.frombuffer(r[0], "int64"))
    return hashed.value, vectors.treeReduce(lambda a, b: a + b)


def _looked_up(shared: Broadcast, b_size: int):
    """Counts of each text's links, and how many are the highest of their token of b."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed, counts = shared.value
        highest = np.zeros(b_size, "int64")
        np.maximum.at(highest, hashed.keys % b_size, counts)
        for part, sizes in _parts(batches, "links", _LINKS):
            links = _links(part)
            n = counts[hashed.numbers(links)]
            ends = sizes.cumsum() // 4
            by_row = lambda values: pa.array(np.diff(np.concatenate([[0], values.cumsum()])[ends], prepend=0), pa.int64())
            n_links = pa.array(sizes // 4)
            columns = [*part.columns[:3], n_links, n_links, by_row(n == highest[links % b_size]), by_row(n), part.column("groups_sha256")]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return run


def align_tokens(docs: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: its tokens by both tokenizers, groups, links and their counts.

    ``n_best`` links hold the pair that the corpus links most often for its second
    token, ties included; ``count_sum`` adds up the counts of all links. A text
    that is null or empty, or that either tokenizer does not give back byte for
    byte, has no tokens: zeros, and '' for the digest of its groups. Repeated rows
    count as often as they come. ``folder`` holds the tokenizers' files and must be
    readable by every executor.

    The first pass writes each document's links, four bytes each, so the second
    aligns from those and not from the text.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    aligned = written(source.mapInArrow(_aligned(folder), _ALIGNED), "token-links")
    shared = docs.sparkSession.sparkContext.broadcast(pair_counts(aligned))
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return aligned.mapInArrow(_looked_up(shared, len(tokenizers(folder).b_bytes)), schema)


def document_token_links(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """The aligned tokens of every document of a corpus folder.

    ``tokenizer_folder`` holds the tokenizer files, by default ``TOKENIZER_DIR`` names it.
    """
    return align_tokens(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_folder or os.environ["TOKENIZER_DIR"])
