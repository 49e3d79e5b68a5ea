"""Mixed numeric/nominal k-means (k-prototypes with unit nominal weight).

Distance from a row to a centroid is the sum of squared differences of the
scaled numerics plus 1 for each nominal that differs (null differs from every
value). Centroids are numeric means and nominal modes of their members.

Nominal values are replaced once by numbers in the order of the values, so the
rounds compare and count numbers, however long the texts are. Each round is one
distributed job over the coded rows: a task assigns its rows to their nearest
centroid in Arrow batches and returns, per cluster, sums and value counts, which
Spark adds up. Only the k clusters' sizes, means, modes and a membership
fingerprint reach the driver. Once the centroids move little, rows that are
nearer to their own by more than such moves can make up are summed up for good,
and the rounds compare only the rest. The fit stops when no row changes cluster (the
fingerprints of two consecutive rounds agree) or after ``max_iter`` rounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.keys import dense_keys
from ..session import written
from .features import NUMERIC

_FINGERPRINT_MOD = 1_000_003
#: Rows that a task compares with all centroids at once.
_SLICE = 5_000
#: Rows that a task sums up before it hands lines on.
_HELD = 2_000_000
#: Nominals of at most so many values are counted in an array, and looked up by each task in a list of its own.
_DENSE, _FEW = 5_000, 100_000
#: Rounds over fewer rows than this are short, so no rows are set apart from them.
_MANY = 1_000_000
#: Rows drawn for each seed wanted.
_DRAWN = 20


@dataclass
class Centroid:
    numeric: dict[str, float | None]
    nominal: dict[str, str | None]


@dataclass
class ClusterModel:
    """A fitted clustering: centroids in seed order, sizes and fit statistics.

    ``anchors`` are the centroids that the last round assigned rows by. They
    equal ``centroids`` up to rounding unless the fit ran out of rounds.
    """

    centroids: list[Centroid]
    sizes: list[int]
    iterations: int
    nominal: tuple[str, ...]
    anchors: list[Centroid]
    converged: bool = True

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``cluster`` (nearest anchor, ties to the lowest id) and
        ``distance`` to every row."""
        return assign(rows, self.anchors, self.nominal)


def _centroid_arrays(centroids: list[Centroid], nominal: tuple[str, ...]):
    numeric = np.array(
        [[np.nan if c.numeric.get(n) is None else float(c.numeric[n]) for n in NUMERIC] for c in centroids],
        dtype="float64",
    )
    labels = np.array([[c.nominal.get(n) for n in nominal] for c in centroids], dtype=object)
    return numeric, labels


def _numeric_distance(x: np.ndarray, cx: np.ndarray) -> np.ndarray:
    """A numeric pair with one side missing counts 1 (the range of a scaled attribute), both missing 0."""
    diff = x[:, None, :] - cx[None, :, :]
    x_missing = np.isnan(x)[:, None, :]
    c_missing = np.isnan(cx)[None, :, :]
    return np.where(x_missing | c_missing, np.where(x_missing & c_missing, 0.0, 1.0), diff * diff).sum(axis=2)


def nearest(x: np.ndarray, labels: np.ndarray, cx: np.ndarray, clabels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid (ties to the lowest index) and its distance for a batch.

    ``x`` holds scaled numerics (NaN for null), ``labels`` nominal values
    (None for null); ``cx`` and ``clabels`` the same for the centroids. A
    nominal counts 1 unless both are equal and present.
    """
    dist = _numeric_distance(x, cx)
    if labels.shape[1]:
        present = pd.notna(labels)
        same = (labels[:, None, :] == clabels[None, :, :]) & present[:, None, :]
        dist = dist + (~same).sum(axis=2)
    best = np.argmin(dist, axis=1)
    return best.astype("int32"), dist[np.arange(len(best)), best]


def _exact(x: np.ndarray, own: np.ndarray, cx: np.ndarray, codes: np.ndarray) -> np.ndarray:
    same = (own[:, None, :] == codes[None, :, :]) & (own[:, None, :] >= 0)
    return np.argmin(_numeric_distance(x, cx) + (~same).sum(axis=2), axis=1)


def nearest_coded(x: np.ndarray, own: np.ndarray, cx: np.ndarray, codes: np.ndarray, lead: np.ndarray | None = None) -> np.ndarray:
    """The nearest centroid of rows whose nominals are numbers, -1 for null.

    ``lead``, if given, is filled with how much farther the second nearest is.

    The squares are multiplied out, so one matrix product compares all rows with
    all centroids. Rows with two centroids nearest within its rounding are
    compared again difference by difference.
    """
    if len(x) > _SLICE:
        slices = [slice(i, i + _SLICE) for i in range(0, len(x), _SLICE)]
        return np.concatenate([nearest_coded(x[i], own[i], cx, codes, None if lead is None else lead[i]) for i in slices])
    gone, never = np.isnan(x), np.isnan(cx)
    there, middle = np.where(gone, 0.0, x), np.where(never, 0.0, cx)
    squares, lengths = there * there, (middle * middle).sum(axis=1)
    far = middle @ (-2 * there.T) + lengths[:, None]
    if gone.any() or never.any():
        # Present on one side only counts 1.
        far += (1.0 - never) @ squares.T + never.sum(axis=1)[:, None] + (1.0 - 2 * never - middle * middle) @ gone.T.astype("float64")
    same = np.zeros(far.shape, "int16")
    for j, values in enumerate(np.where(codes < 0, -2, codes).T):
        same += values[:, None] == np.ascontiguousarray(own[:, j])
    far -= same
    if lead is not None:
        lead[:] = np.subtract(*np.partition(far, 1, axis=0)[1::-1]) if len(cx) > 1 else np.inf
    close = far <= far.min(axis=0) + 1e-12 * (squares.sum(axis=1) + lengths.max() + x.shape[1] + own.shape[1])
    best = np.zeros(len(x), "int64")
    for i in range(len(cx) - 1, -1, -1):
        best[close[i]] = i
    unsure = np.flatnonzero(close.sum(axis=0) != 1)
    for i in range(0, len(unsure), 1_000):
        some = unsure[i : i + 1_000]
        best[some] = _exact(x[some], own[some], cx, codes)
    return best


def _places(column: pa.Array, values: pa.Array) -> np.ndarray:
    """Where in ``values`` each text of ``column`` is, -1 for null and for others."""
    return pc.index_in(column, value_set=values.cast(column.type)).fill_null(-1).to_numpy(zero_copy_only=False)


def assign(rows: DataFrame, centroids: list[Centroid], nominal: tuple[str, ...]) -> DataFrame:
    """Add ``cluster`` and ``distance`` with a vectorised Arrow UDF: each batch
    computes its n-by-k distance matrix in numpy. The k centroids travel with
    the function; rows never leave their partition."""
    cx, clabels = _centroid_arrays(centroids, nominal)
    n_numeric = len(NUMERIC)
    known = [pa.array(sorted({v for v in column if v is not None}), pa.string()) for column in clabels.T] if nominal else []
    # A text that no centroid has differs from all of them, as a null does: -1.
    codes = np.array([_places(pa.array(column, pa.string()), values) for values, column in zip(known, clabels.T)], "int64").reshape(len(nominal), -1).T

    @F.arrow_udf("struct<cluster:int,distance:double>")
    def nearest_udf(*cols: pa.Array) -> pa.Array:
        x = np.column_stack([c.to_numpy(zero_copy_only=False).astype("float64") for c in cols[:n_numeric]])
        own = np.empty((len(x), len(known)), "int64")
        for j, values in enumerate(known):
            own[:, j] = _places(cols[n_numeric + j], values)
        best = nearest_coded(x, own, cx, codes)
        to, gone = cx[best], np.isnan(x)
        apart = np.where(gone | np.isnan(to), gone != np.isnan(to), (x - to) ** 2).sum(axis=1)
        apart = apart + ((own != codes[best]) | (own < 0)).sum(axis=1)
        return pa.StructArray.from_arrays([pa.array(best.astype("int32")), pa.array(apart)], ["cluster", "distance"])

    out = nearest_udf(*[F.col(c) for c in (*NUMERIC, *nominal)])
    return rows.withColumn("_nearest", out).select(
        "*", F.col("_nearest.cluster").alias("cluster"), F.col("_nearest.distance").alias("distance")
    ).drop("_nearest")


def _packed(m: int) -> np.dtype:
    """A row of the rounds: its numerics, hash, and ``m`` nominals' codes and how common each is."""
    return np.dtype([("x", "<f8", len(NUMERIC)), ("mark", "<i8"), ("own", "<i8", m), ("common", "u1", m)])


def _marks(rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """A hash of each row's key, numerics and codes."""
    mark = keys.astype("uint64")
    for column in (*rows["x"].T.view("uint64"), *rows["own"].T.view("uint64")):
        mark = (mark ^ column) * np.uint64(0x9E3779B97F4A7C15)
        mark ^= mark >> np.uint64(32)
    return (mark % np.uint64(_FINGERPRINT_MOD)).astype("int64")


def _pack(m: int, listed: dict[int, tuple[int, pa.Array, np.ndarray]]):
    """Writes each row as one run of bytes, which a round hands over as it is.

    ``listed`` has the first code, the values in order, and how common each is,
    of the nominals that come as texts. The others come as codes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros(batch.num_rows, _packed(m))
            for j, c in enumerate(NUMERIC):
                rows["x"][:, j] = batch.column(c).to_numpy(zero_copy_only=False)
            for j in range(m):
                if j in listed:
                    first, values, common = listed[j]
                    place = _places(batch.column(f"value_{j}"), values)
                    rows["own"][:, j] = np.where(place < 0, -1, place + first)
                    # The last entry is that of nulls.
                    rows["common"][:, j] = common[place]
                else:
                    rows["own"][:, j], rows["common"][:, j] = (batch.column(f"{x}_{j}").to_numpy() for x in ("code", "common"))
            rows["mark"] = _marks(rows, batch.column("key").to_numpy())
            size = pa.binary(_packed(m).itemsize)
            yield pa.RecordBatch.from_arrays([pa.Array.from_buffers(size, len(rows), [None, pa.py_buffer(rows)]).cast(pa.binary())], ["row"])

    return run


def _unpack(column: pa.BinaryArray, m: int) -> np.ndarray:
    start = np.frombuffer(column.buffers()[1], "int32")[column.offset] if len(column) else 0
    return np.frombuffer(column.buffers()[2] or b"", _packed(m), len(column), start)


def code_rows(prepared: DataFrame, nominal: tuple[str, ...]) -> tuple[DataFrame, DataFrame, np.ndarray]:
    """(packed rows, dictionary of ``attribute``, ``value`` and ``code``, first code and number of codes of each nominal).

    Codes rise with the value within an attribute. A null has code -1. Each row
    keeps a ``mark``, a hash of its key and values, and for each value the
    power of 2 that the number of rows with it reaches.
    """
    pairs = F.array(*(F.struct(F.lit(i).alias("attribute"), F.col(c).alias("value")) for i, c in enumerate(nominal)))
    values = prepared.select(F.inline(pairs)).filter(F.col("value").isNotNull()).groupBy("attribute", "value").agg(F.count("*").alias("n"))
    values = values.select("attribute", "value", F.floor(F.log2("n") + 1e-9).cast("int").alias("common"))
    dictionary = written(dense_keys(values.withColumn("pair", F.struct("attribute", "value")), "pair", "code").drop("pair"), "nominal-values")
    spans = np.zeros((len(nominal), 2), "int64")
    for r in dictionary.groupBy("attribute").agg(F.min("code").alias("first"), F.count("*").alias("n")).collect():
        spans[r["attribute"]] = r["first"], r["n"]
    few = [i for i in range(len(nominal)) if spans[i, 1] <= _FEW]
    listed = {}
    for i in few:
        known = dictionary.filter(F.col("attribute") == i).select("code", "value", "common").toArrow().sort_by("code")
        listed[i] = int(spans[i, 0]), known["value"].combine_chunks(), np.append(known["common"].to_numpy(), 0).astype("uint8")
    texts = [F.col(nominal[i]).alias(f"value_{i}") for i in few]
    many = [i for i in range(len(nominal)) if i not in listed]
    rows = prepared.select(F.xxhash64("event_key").alias("key"), *NUMERIC, *texts, *(nominal[i] for i in many))
    for i in sorted(many, key=lambda i: -spans[i, 1]):
        codes = dictionary.filter(F.col("attribute") == i).select(F.col("value").alias(nominal[i]), F.col("code").alias(f"code_{i}"), F.col("common").alias(f"common_{i}"))
        rows = rows.join(codes, nominal[i], "left").drop(nominal[i])
    rows = rows.fillna({f"{kind}_{i}": none for i in many for kind, none in (("code", -1), ("common", 0))}) if many else rows
    return written(rows.mapInArrow(_pack(len(nominal), listed), "row binary"), "coded-rows"), dictionary, spans


class _Counts:
    """Counts of (cluster, value) for one nominal; values too rare to be a mode are left out."""

    def __init__(self, k: int, first: int, n: int, least: np.ndarray):
        self.k, self.first, self.n, self.least = k, first, max(n, 1), least
        self.dense = np.zeros(k * self.n, "int64") if self.n <= _DENSE else None
        self.keys: list[np.ndarray] = []
        self.single = np.full(k, np.iinfo("int64").max)

    def add(self, cluster: np.ndarray, own: np.ndarray, common: np.ndarray) -> None:
        keys = cluster * self.n + (own - self.first)
        if self.dense is not None:
            self.dense += np.bincount(keys[own >= 0], minlength=len(self.dense))
            return
        there = (own >= 0) & (common >= self.least[cluster])
        # Of values that one row has, only a cluster's smallest can be its mode.
        alone = there & (common == 0)
        np.minimum.at(self.single, cluster[alone], own[alone])
        self.keys.append(keys[there & ~alone])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cluster, code and number of rows."""
        if self.dense is not None:
            keys = np.flatnonzero(self.dense)
            return keys // self.n, keys % self.n + self.first, self.dense[keys]
        keys, n = np.unique(np.concatenate([np.empty(0, "int64"), *self.keys]), return_counts=True)
        one = np.flatnonzero(self.single < np.iinfo("int64").max)
        return np.append(keys // self.n, one), np.append(keys % self.n + self.first, self.single[one]), np.append(n, one * 0 + 1)


_LINE = "cluster int, attribute int, code long, n long, total double, marks long"
_LINE_TYPES = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.float64(), pa.int64()]


class _Sums:
    """What rows add up to by cluster.

    A cluster has one line of attribute -1 with its size and marks, one for each
    numeric (counted from 1000), and one for each value of each nominal.
    """

    def __init__(self, k: int, spans: np.ndarray, least: np.ndarray):
        self.k, self.sizes, self.marks = k, np.zeros(k, "int64"), np.zeros(k, "int64")
        self.there, self.totals = np.zeros((len(NUMERIC), k), "int64"), np.zeros((len(NUMERIC), k))
        self.counts = [_Counts(k, *span, least[:, j]) for j, span in enumerate(spans)]

    def add(self, rows: np.ndarray, cluster: np.ndarray) -> None:
        n = np.bincount(cluster, minlength=self.k)
        self.sizes += n
        # Marks are below 2 ** 20, so these sums are exact.
        self.marks += np.bincount(cluster, rows["mark"], minlength=self.k).astype("int64")
        for j, column in enumerate(np.ascontiguousarray(rows["x"].T)):
            gone = np.isnan(column)
            whole = not gone.any()
            self.there[j] += n if whole else np.bincount(cluster[~gone], minlength=self.k)
            self.totals[j] += np.bincount(cluster, column if whole else np.where(gone, 0.0, column), minlength=self.k)
        for j, c in enumerate(self.counts):
            c.add(cluster, rows["own"][:, j], rows["common"][:, j])

    def lines(self) -> list[pa.Array]:
        ids = np.arange(self.k)
        none = ids * 0
        found = [(ids, none - 1, none, self.sizes, none * 0.0, self.marks)]
        found += [(ids, none + 1000 + j, none, self.there[j], self.totals[j], none) for j in range(len(NUMERIC))]
        for j, c in enumerate(self.counts):
            cluster, code, n = c.lines()
            found.append((cluster, cluster * 0 + j, code, n, cluster * 0.0, cluster * 0))
        columns = [np.concatenate(c) for c in zip(*found)]
        return [pa.array(c[columns[3] > 0], t) for c, t in zip(columns, _LINE_TYPES)]


def _summaries(cx: np.ndarray, codes: np.ndarray, spans: np.ndarray, least: np.ndarray, slack: float | None = None):
    """Assigns rows to the nearest centroid and sums them up by cluster.

    With ``slack``, rows whose second nearest centroid is farther by more than
    that are ``settled`` and summed up apart; the others are also handed on.
    """
    names = [field.split()[0] for field in _LINE.split(", ")] + ([] if slack is None else ["settled", "row"])
    k, m = codes.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summed() -> Iterator[pa.RecordBatch]:
            for settled, part in enumerate(sums):
                lines = part.lines()
                more = [] if slack is None else [pa.array(np.full(len(lines[0]), bool(settled))), pa.nulls(len(lines[0]), pa.binary())]
                yield pa.RecordBatch.from_arrays(lines + more, names)

        held = 0
        for batch in batches:
            if not held:
                sums = [_Sums(k, spans, least) for _ in range(1 if slack is None else 2)]
            rows = _unpack(batch.column(0), m)
            x, own = np.ascontiguousarray(rows["x"]), np.ascontiguousarray(rows["own"])
            if slack is None:
                sums[0].add(rows, nearest_coded(x, own, cx, codes))
            else:
                lead = np.empty(len(rows))
                cluster = nearest_coded(x, own, cx, codes, lead)
                # What a centroid's move can change is known for numerics from 0 to 1.
                settled = (lead > slack) & ~((x < 0) | (x > 1)).any(axis=1)
                sums[1].add(rows[settled], cluster[settled])
                sums[0].add(rows[~settled], cluster[~settled])
                left = batch.column(0).filter(pa.array(~settled))
                yield pa.RecordBatch.from_arrays([*(pa.nulls(len(left), t) for t in (*_LINE_TYPES, pa.bool_())), left], names)
            held += len(rows)
            if held >= _HELD:
                yield from summed()
                held = 0
        if held:
            yield from summed()

    return run


def _added_up(lines: DataFrame) -> DataFrame:
    return lines.groupBy("cluster", "attribute", "code").agg(*(F.sum(c).alias(c) for c in ("n", "total", "marks")))


def _cluster_statistics(lines: DataFrame, m: int) -> dict[int, dict]:
    """Per cluster: size, fingerprint, numeric means, and codes and counts of the nominal modes (ties to the lowest)."""
    picked = _added_up(lines).groupBy("cluster", "attribute").agg(
        *(F.sum(c).alias(c) for c in ("total", "marks")), F.max("n").alias("n"), F.min_by("code", F.struct(-F.col("n"), "code")).alias("mode")
    )
    stats: dict[int, dict] = {}
    for r in picked.collect():
        entry = stats.setdefault(r["cluster"], {"means": np.full(len(NUMERIC), np.nan), "modes": np.full(m, -1), "counts": np.zeros(m, "int64")})
        if r["attribute"] < 0:
            entry["members"] = (r["n"], r["marks"])
        elif r["attribute"] >= 1000:
            entry["means"][r["attribute"] - 1000] = r["total"] / r["n"]
        else:
            entry["modes"][r["attribute"]], entry["counts"][r["attribute"]] = r["mode"], r["n"]
    return stats


def reach(cx: np.ndarray, codes: np.ndarray, to: np.ndarray, to_codes: np.ndarray) -> float:
    """The most that any row's lead can shrink when the centroids move, its numerics being null or from 0 to 1."""
    if cx.shape != to.shape or (np.isnan(cx) != np.isnan(to)).any():
        return np.inf
    # A squared difference changes by (to - cx) * (to + cx - 2 * x), which is most at an end of x.
    ends = np.nan_to_num(np.stack([(to - cx) * (to + cx), (to - cx) * (to + cx - 2)]))
    changed = (codes != to_codes).sum(axis=1)
    farther, nearer = (np.maximum(e, 0).max(axis=0).sum(axis=1) + changed for e in (ends, -ends))
    return float(farther.max() + nearer.max())


@dataclass
class _Open:
    """The rows that may still change cluster while no lead can have shrunk by ``slack`` since the given centroids."""

    rows: DataFrame
    n: int
    settled: DataFrame | None
    slack: float
    cx: np.ndarray
    codes: np.ndarray
    least: np.ndarray

    def holds(self, cx: np.ndarray, codes: np.ndarray) -> bool:
        return reach(self.cx, self.codes, cx, codes) + 1e-9 < self.slack


class _Rounds:
    """Assigns all rows to centroids, round after round, and compares only those that may have moved.

    ``open`` narrows from all rows to fewer and fewer. When the centroids have
    moved too far for a step, the rounds go back to the rows before it.
    """

    def __init__(self, coded: DataFrame, spans: np.ndarray):
        self.coded, self.spans, self.open = coded, spans, []
        self.last: tuple[np.ndarray, np.ndarray] | None = None
        self.n = coded.count()

    def statistics(self, cx: np.ndarray, codes: np.ndarray, least: np.ndarray) -> dict[int, dict]:
        """:func:`_cluster_statistics` of all rows.

        A mode is right if its count reaches 2 ** ``least``: values that fewer rows have are not counted.
        """
        moved = reach(*self.last, cx, codes) if self.last else np.inf
        self.last = cx, codes
        self.open = self.open[: next((i for i, o in enumerate(self.open) if not o.holds(cx, codes)), len(self.open))]
        top = self.open[-1] if self.open else _Open(self.coded, self.n, None, 2.0, cx, codes, least)
        slack = max(8 * moved, 1e-6)
        if top.n >= _MANY and slack <= top.slack / 4:
            lines = self._narrow(top, cx, codes, least, slack)
            top = self.open[-1]
        else:
            lines = top.rows.mapInArrow(_summaries(cx, codes, self.spans, least), _LINE)
        stats = _cluster_statistics(lines.unionByName(top.settled) if top.settled else lines, codes.shape[1])
        least = np.maximum(least, top.least)
        if any((entry["counts"] < (1 << least[i]))[least[i] > 0].any() for i, entry in stats.items()):
            self.open = []
            return _cluster_statistics(self.coded.mapInArrow(_summaries(cx, codes, self.spans, least * 0), _LINE), codes.shape[1])
        return stats

    def _narrow(self, top: _Open, cx: np.ndarray, codes: np.ndarray, least: np.ndarray, slack: float) -> DataFrame:
        """Sum up for good the rows of ``top`` that lead by more than ``slack``; the lines of the others."""
        both = written(top.rows.mapInArrow(_summaries(cx, codes, self.spans, least, slack), f"{_LINE}, settled boolean, row binary"), "open-rows")
        names = [field.split()[0] for field in _LINE.split(", ")]
        settled = both.filter("settled").select(names)
        settled = written(_added_up(settled.unionByName(top.settled) if top.settled else settled), "settled-rows")
        rows = both.filter(F.col("row").isNotNull()).select("row")
        self.open.append(_Open(rows, rows.count(), settled, slack, cx, codes, np.maximum(least, top.least)))
        return both.filter("not settled").select(names)


def seed_rows(prepared: DataFrame, k: int, seed: int, nominal: tuple[str, ...]) -> DataFrame:
    """k distinct attribute tuples picked pseudo-randomly but reproducibly by ``seed``.

    Each tuple stands for its row with the smallest key. Rows are hashed with the
    seed, and the tuples whose rows have the k smallest hashes win. So a few rows
    with small hashes hold them all, unless most are copies of rows with smaller
    keys; only the tuples of those few are looked up among all rows.
    """
    attrs = [*NUMERIC, *nominal]
    tuple_hash = F.xxhash64(*attrs)
    drawn = prepared.select(F.xxhash64(F.lit(seed), "event_key", *attrs).alias("_h"), tuple_hash.alias("_tuple")).orderBy("_h").limit(_DRAWN * k).collect()
    own = prepared.sparkSession.createDataFrame(pa.table({"_tuple": pa.array({r["_tuple"] for r in drawn}, pa.int64())}))
    near = prepared.withColumn("_tuple", tuple_hash).join(F.broadcast(own), "_tuple", "left_semi")
    ranked = _ranked(near, seed, attrs)
    if len(drawn) == _DRAWN * k:
        ranked = written(ranked.filter(F.col("_h") < drawn[-1]["_h"]), "seed-rows")
        if ranked.count() < k:
            ranked = _ranked(prepared, seed, attrs)
    return ranked.orderBy("_h", "_first").limit(k)


def _ranked(rows: DataFrame, seed: int, attrs: list[str]) -> DataFrame:
    distinct = rows.groupBy(*attrs).agg(F.min("event_key").alias("_first"))
    return distinct.select(*attrs, F.xxhash64(F.lit(seed), "_first", *attrs).alias("_h"), "_first")


def seed_centroids(prepared: DataFrame, k: int, seed: int, nominal: tuple[str, ...]) -> list[Centroid]:
    rows = sorted(seed_rows(prepared, k, seed, nominal).collect(), key=lambda r: (r["_h"], r["_first"]))
    return [Centroid({n: r[n] for n in NUMERIC}, {n: r[n] for n in nominal}) for r in rows]


def _codes(dictionary: DataFrame, centroids: list[Centroid], nominal: tuple[str, ...]) -> np.ndarray:
    """The codes of the centroids' nominals."""
    wanted = {(i, c.nominal[n]) for c in centroids for i, n in enumerate(nominal) if c.nominal[n] is not None}
    asked = dictionary.sparkSession.createDataFrame(sorted(wanted), "attribute int, value string")
    known = {(r["attribute"], r["value"]): r["code"] for r in dictionary.join(asked, ["attribute", "value"]).collect()}
    return np.array([[known.get((i, c.nominal[n]), -1) for i, n in enumerate(nominal)] for c in centroids], "int64").reshape(len(centroids), -1)


def _named(dictionary: DataFrame, means: list[np.ndarray], modes: list[np.ndarray], nominal: tuple[str, ...]) -> list[Centroid]:
    wanted = sorted({int(code) for row in modes for code in row if code >= 0})
    values = {r["code"]: r["value"] for r in dictionary.filter(F.col("code").isin(wanted)).collect()}
    plain = lambda x: None if np.isnan(x) else float(x)
    return [Centroid(dict(zip(NUMERIC, map(plain, m))), {n: values.get(int(c)) for n, c in zip(nominal, row)}) for m, row in zip(means, modes)]


def fit(
    prepared: DataFrame, k: int = 22, seed: int = 10, max_iter: int = 500, nominal: tuple[str, ...] = ()
) -> ClusterModel:
    """Fit mixed k-means on ``prepared`` rows (write them first).

    Stops when no row moves, or after ``max_iter`` rounds. Either way the
    centroids are the means and modes of the last round's members.
    """
    coded, dictionary, spans = code_rows(prepared, nominal)
    seeds = seed_centroids(prepared, k, seed, nominal)
    cx, codes = _centroid_arrays(seeds, nominal)[0], _codes(dictionary, seeds, nominal)
    previous, least, rounds = None, np.zeros(codes.shape, "int64"), _Rounds(coded, spans)
    for iterations in range(1, max_iter + 1):
        stats = rounds.statistics(cx, codes, least)
        # An empty cluster is nearest to no row, so leaving it out moves none.
        kept = sorted(stats)
        anchors = [cx[i] for i in kept], [codes[i] for i in kept]
        means, modes = [stats[i]["means"] for i in kept], [stats[i]["modes"] for i in kept]
        members = [stats[i]["members"] for i in kept]
        converged = members == previous
        if converged or iterations == max_iter:
            centroids, last = _named(dictionary, means, modes, nominal), _named(dictionary, *anchors, nominal)
            return ClusterModel(centroids, [size for size, _ in members], iterations, nominal, last, converged)
        previous, cx, codes = members, np.array(means), np.array(modes)
        # A mode seldom loses three quarters of its rows in a round, so rarer values need no count.
        least = np.log2(np.maximum([stats[i]["counts"] // 4 for i in kept], 1)).astype("int64").reshape(codes.shape)
    raise ValueError("max_iter must be at least 1")
