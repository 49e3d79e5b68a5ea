"""Set-similarity join of documents on word shingles, exact at a Jaccard bound.

The join looks only at keys that two similar sets cannot avoid sharing:

* Shingles are ordered with rare ones first, by hash within a class. The first
  shingle that two similar sets share lies in a short prefix of both. If it is
  rare, it is a key by itself.
* If the prefix reaches into frequent shingles, these are indexed in
  combinations: the prefix is extended until two similar sets must share two
  neighbouring shingles in it, and each pair of neighbours is a key. A passage
  that thousands of documents quote then joins few of them.

Any split into rare and frequent gives the same links, so counting may confuse
shingles whose hashes begin with the same 32 bits.

Documents with equal sets are one node. Every node is first compared with
a few hubs of each key it has, so a large group of copies costs few comparisons
a copy. Only nodes that this leaves outside a key's largest component are then
compared with the others there: once a pair, at the first key it shares, and
only where sketches of both sets allow the bound. Sets are identified by 64-bit
hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perilmart.llm.components import components
from perilmart.llm.shingles import Hasher, distinct, mix, signature
from perilmart.session import job_dir

#: At most so many shingles are known to be frequent (4 bytes each in every task).
MAX_FREQUENT = 4_000_000
#: A shingle in fewer documents than this is always rare.
MIN_FREQUENT = 20
#: Shingles that one counting task takes.
COUNTED_AT_ONCE = 2_000_000
#: Up to so many ids go to every executor (16 bytes each); more are joined by a shuffle.
MAX_BROADCAST_IDS = 1_000_000
#: Nodes compared with these numbers by exclusive or come in as many different orders; the first in each is a hub of its key.
_ORDERS = tuple(int(x) for x in np.random.default_rng(11).integers(-(1 << 63), 1 << 63, 12))
_SALT = np.uint64(0xD6E8FEB86659FD93)
_SKETCH = ("bits0", "bits1", "bits2", "bits3")
#: Texts that a task hashes at once.
_AT_ONCE = 1_000
#: Sets that a task remembers, so as to list the keys of copies once; one that it forgot is only listed again.
_REMEMBERED = 500_000
#: So many of a node's keys before each one tell whether a pair has met already; a pair that they miss is only compared twice.
EARLIER_KEYS = 8


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _AT_ONCE):
            yield batch.slice(at, _AT_ONCE)


def _profile(shingles: np.ndarray) -> bytes:
    """How many shingle hashes begin with each byte."""
    return np.bincount(shingles >> np.uint64(56), minlength=256).astype(np.uint32).tobytes()


def _sketch(profile: bytes) -> np.ndarray:
    """Which of a profile's counts are odd, as four 64-bit numbers.

    Every shingle that only one of two sets has changes one bit, so two
    sketches never differ in more bits than the sets differ in shingles.
    """
    return np.packbits(np.frombuffer(profile, dtype=np.uint32) & 1).view(np.int64)


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(width)
        for batch in _slices(batches):
            found = [(len(s), int(signature(s)), _profile(s)) for s in hasher.sets(batch.column(1))]
            columns = [pa.array([x[i] for x in found], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))]
            sketches = np.array([_sketch(x[2]) for x in found], dtype=np.int64).reshape(-1, 4)
            names = ["id", "size", "node", "profile", *_SKETCH]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, *map(pa.array, sketches.T.copy())], names)

    return run


def _gaps(codes: np.ndarray) -> bytes:
    gaps = np.diff(codes)
    narrow = not len(gaps) or int(gaps.max()) < 1 << 16
    return codes[:1].tobytes() + bytes([narrow]) + (gaps.astype(np.uint16) if narrow else gaps).tobytes()


def _from_gaps(packed: bytes) -> np.ndarray:
    gaps = np.frombuffer(packed[5:], dtype=np.uint16 if packed[4] else np.uint32)
    return np.cumsum(np.concatenate([np.frombuffer(packed[:4], dtype=np.uint32), gaps]), dtype=np.uint32)


def _codes(width: int, groups: int):
    """The first 32 bits of every shingle by range of values, each range sorted
    and packed as gaps, which mostly fit 16 bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(width)
        limits = (np.arange(1, groups, dtype=np.uint64) * np.uint64((1 << 32) // groups)).astype(np.uint32)
        for batch in batches:
            sets = [(s >> np.uint64(32)).astype(np.uint32) for s in hasher.sets(batch.column(0))]
            if not sets:
                continue
            codes = np.sort(np.concatenate(sets))
            parts = np.split(codes, np.searchsorted(codes, limits))
            full = [i for i, part in enumerate(parts) if len(part)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(full, pa.int64()), pa.array([_gaps(parts[i]) for i in full], pa.binary())], ["part", "codes"]
            )

    return run


def _frequent(least: int):
    def run(table: pa.Table) -> pa.Table:
        codes = np.concatenate([_from_gaps(x.as_py()) for x in table["codes"]])
        values, counts = np.unique(codes, return_counts=True)
        return pa.table({"codes": pa.array([values[counts >= least].tobytes()], pa.binary())})

    return run


def _keys(width: int, percent: int, frequent):
    """Index keys of each text: see the module's description.

    With J >= percent / 100, a set of ``size`` shingles shares at least
    percent/100 of them, and at most (100 - percent)/percent of ``size``
    shingles lie in just one of the two sets. Among twice as many neighbours
    plus two, two shared ones must stand side by side.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, known, seen = Hasher(width), np.frombuffer(frequent.value, dtype=np.uint32), set()
        for batch in _slices(batches):
            keys, nodes, sizes = [], [], []
            for shingles in hasher.sets(batch.column(0)):
                size = len(shingles)
                node = signature(shingles)
                if not size or node in seen:
                    continue
                if len(seen) >= _REMEMBERED:
                    seen.clear()
                seen.add(node)
                codes = (shingles >> np.uint64(32)).astype(np.uint32)
                at = np.searchsorted(known, codes)
                common = known[np.minimum(at, len(known) - 1)] == codes if len(known) else np.zeros(size, dtype=bool)
                prefix = size - -(-percent * size // 100) + 1
                own = shingles[~common][:prefix]
                if len(own) < prefix:
                    row = shingles[common][: 2 * ((100 - percent) * size // percent) + 2]
                    own = np.concatenate([own, mix(row[:-1] * _SALT + row[1:])])
                keys.append(own)
                nodes.append(np.full(len(own), node))
                sizes.append(np.full(len(own), size))
            if keys:
                columns = [np.concatenate(x).view(np.int64) for x in (keys, nodes, sizes)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["key", "node", "size"])

    return run


def _packed_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(width)
        for batch in _slices(batches):
            sets = list(hasher.sets(batch.column(0)))
            nodes = np.array([signature(s) for s in sets], dtype=np.int64)
            packed = pa.array([s.tobytes() for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(nodes), packed], ["node", "shingles"])

    return run


def _possible(percent: int):
    """Keeps pairs whose profiles allow enough shared shingles: there are never
    more than the smaller counts' sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(i).to_pylist()), dtype=np.uint32).reshape(-1, 256).astype(np.int64) for i in (2, 3))
            most = np.minimum(x, y).sum(axis=1)
            yield batch.select([0, 1]).filter(pa.array(100 * most >= percent * (x.sum(axis=1) + y.sum(axis=1) - most)))

    return run


def _similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(z.as_buffer(), dtype=np.uint64) for z in (x, y))
                union = len(distinct(np.concatenate([x, y])))
                keep.append(100 * (len(x) + len(y) - union) >= percent * union)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def _joined(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    side = lambda name: values.select(F.col("node").alias(name), F.col(column).alias(f"{name}_{column}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", f"a_{column}", f"b_{column}")


def _may_be_similar(x: str, y: str, percent: int) -> Column:
    """Whether sizes and sketches, in columns that end in ``x`` and ``y``, allow the bound."""
    differing = sum((F.bit_count(F.col(c + x).bitwiseXOR(F.col(c + y))) for c in _SKETCH), F.lit(0))
    sizes = F.col("size" + x), F.col("size" + y)
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & ((100 + percent) * differing <= (100 - percent) * (sizes[0] + sizes[1]))


def _sketched(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs of nodes that may be similar: sketches are a thirtieth of a profile to move."""
    known = nodes.select("node", "size", *_SKETCH).dropDuplicates(["node"])
    side = lambda name: known.select(F.col("node").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("size", *_SKETCH)))
    return pairs.join(side("a"), "a").join(side("b"), "b").filter(_may_be_similar("_a", "_b", percent)).select("a", "b")


def _linked(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, percent: int, folder: str) -> DataFrame:
    """The pairs of nodes that are similar, written under ``folder``.

    Profiles rule out most others, so few texts are read again for their sets.
    """
    spark = pairs.sparkSession
    profiles = nodes.select("node", "profile").dropDuplicates(["node"])
    _joined(pairs, profiles, "profile").mapInArrow(_possible(percent), "a long, b long").write.parquet(f"{folder}/possible")
    possible = spark.read.parquet(f"{folder}/possible")

    involved = possible.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = nodes.join(involved, "node", "left_semi").groupBy("node").agg(F.min("id").alias("wanted")).select("wanted").distinct()
    wanted = F.broadcast(wanted) if involved.count() <= MAX_BROADCAST_IDS else wanted.hint("shuffle_hash")
    texts = docs.join(wanted, F.col("id").eqNullSafe(F.col("wanted")), "left_semi").select("text")
    texts.mapInArrow(_packed_sets(width), "node long, shingles binary").dropDuplicates(["node"]).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    _joined(possible, sets, "shingles").mapInArrow(_similar(percent), "a long, b long").write.parquet(f"{folder}/links")
    return spark.read.parquet(f"{folder}/links")


def _unconnected(shared: DataFrame, grouped: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a key, lie in different components, have not been
    compared through a hub of that key, and may be similar by size and sketch."""
    placed = shared.join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node"))
    counts = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    largest = counts.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("parts"))
    apart = placed.join(largest.filter("parts > 1").drop("parts"), "key")
    before = Window.partitionBy("node").orderBy("key").rowsBetween(-EARLIER_KEYS, -1)
    apart = apart.withColumn("earlier", F.collect_list("key").over(before)).filter(~F.array_contains("hubs", F.col("node")))
    apart = apart.join(nodes.select("node", *_SKETCH).dropDuplicates(["node"]), "node")
    values = ("node", "size", "component", "earlier", *_SKETCH)
    x = apart.filter("component != largest").select("key", *(F.col(c).alias(f"{c}_x") for c in values))
    y = apart.select("key", (F.col("component") == F.col("largest")).alias("inside"), *(F.col(c).alias(f"{c}_y") for c in values))
    pairs = x.join(y, "key").filter(
        (F.col("component_x") != F.col("component_y"))
        & (F.col("inside") | (F.col("node_x") < F.col("node_y")))
        & _may_be_similar("_x", "_y", percent)
        & ~F.arrays_overlap("earlier_x", "earlier_y")
    )
    return pairs.select(F.least("node_x", "node_y").alias("a"), F.greatest("node_x", "node_y").alias("b")).distinct()


def similar_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 4, percent: int = 85
) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``n_shingles`` (distinct
    shingles) and ``component_id``, the smallest id among the documents that
    links connect it to, itself included.

    Two documents are linked when the shingles they share are at least
    ``percent`` per cent of those that either has. A text without words (or
    null) is linked with nothing. Repeated rows come out as often as they came
    in; ids are whole numbers, and a null id stays null unless links lead to
    another one. Columns besides the two named are ignored.
    """
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "similar-groups")
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))

    docs.mapInArrow(_signatures(width), "id long, size long, node long, profile binary, bits0 long, bits1 long, bits2 long, bits3 long").write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    total = nodes.agg(F.sum("size")).first()[0] or 0

    texts = docs.select("text")
    least = max(MIN_FREQUENT, -(-total // MAX_FREQUENT))
    packed = texts.mapInArrow(_codes(width, 1 + total // COUNTED_AT_ONCE), "part long, codes binary")
    known = packed.groupBy("part").applyInArrow(_frequent(least), "codes binary").collect()
    codes = np.sort(np.concatenate([np.zeros(0, np.uint32), *(np.frombuffer(x[0], dtype=np.uint32) for x in known)]))
    frequent = spark.sparkContext.broadcast(codes.tobytes())

    index = texts.mapInArrow(_keys(width, percent, frequent), "key long, node long, size long")
    ends = index.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high")
    index.join(ends.select("key"), "key").distinct().write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")

    lowest = shared.groupBy("key").agg(*(F.min(F.col("node").bitwiseXOR(x)).bitwiseXOR(x).alias(f"hub{i}") for i, x in enumerate(_ORDERS)))
    hubs = lowest.select("key", F.array_distinct(F.array(*(f"hub{i}" for i in range(len(_ORDERS))))).alias("hubs"))
    shared = shared.join(hubs, "key")
    first = shared.select("node", F.explode("hubs").alias("other")).filter("node != other")
    first = first.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    links = _linked(_sketched(first, nodes, percent), nodes, docs, width, percent, f"{folder}/first")
    grouped = components(links)

    second = _unconnected(shared, grouped, nodes, percent)
    links = links.unionAll(_linked(second, nodes, docs, width, percent, f"{folder}/second"))

    grouped = components(links)
    firsts = nodes.filter("size > 0").groupBy("node").agg(F.min("id").alias("first"))
    placed = firsts.join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(lowest, "component").select("node", "component_id")
    return nodes.join(named, "node", "left").select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal texts among the documents of a corpus folder."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))
