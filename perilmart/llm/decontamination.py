"""Benchmark items quoted in documents, exactly or nearly.

Texts are compared as lower-case words without punctuation. An item is looked
for in windows of its own length:

1. A window starts wherever a document shares a five-word shingle with an item
   at the same distance from the window's start as from the item's. A passage
   similar enough to count always shares one.
2. Window and item get 64-bit SimHash fingerprints of their words. Windows whose
   fingerprint is further from the item's than any near copy's are ruled out.
3. The weighted Jaccard similarity of the five-word shingles (each counted as
   often as it occurs) decides.

All work on documents is done by Spark expressions in the rows themselves. Only
places of shared shingles leave a row, and the stretches of text that hold
them, each once; the work on a quotation grows in step with its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perilmart.llm.wording import bound, rows_where
from perilmart.session import written

WIDTH = 5
#: Bits in which fingerprints may differ: wide enough for near copies with other words at one end.
RADIUS = 26
#: Items' shingles looked for in one pass over the documents; more take more passes.
SHINGLES_PER_PASS = 50_000


def plain_words(text: Column) -> Column:
    lowered = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}\s]+", "")
    return F.array_remove(F.split(lowered, r"\s+"), "")


def shingles(words: str | Column, width: int = WIDTH) -> Column:
    """64-bit hashes of the runs of ``width`` words, in order."""
    column = F.col(words) if isinstance(words, str) else words
    starts = F.slice(column, 1, F.greatest(F.size(column) - (width - 1), F.lit(0)))
    return F.transform(starts, lambda w, i: F.xxhash64(w, *(F.get(column, i + k) for k in range(1, width))))


def simhash(words: str) -> Column:
    """A long whose bits say, for each bit of the words' hashes, whether more
    words have it set than not."""
    hashes = F.transform(F.col(words), lambda w: F.xxhash64(w))

    def bit(b: Column) -> Column:
        votes = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.call_function("getbit", h, b))
        return F.when(2 * votes > F.size(words), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))

    return F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(63)), bit), F.lit(0).cast("long"), lambda x, y: x.bitwiseOR(y))


def numbered(items: Column) -> Column:
    """An array of longs in which the second and later of equal items are told apart by their number."""

    def repeats(ordered: Column) -> Column:
        first = F.filter(
            F.transform(ordered, lambda x, i: F.struct(x.alias("value"), i.alias("at"))),
            lambda x: (x["at"] == 0) | (F.get(ordered, x["at"] - 1) != x["value"]),
        )

        def each(x: Column, end: Column) -> Column:
            return F.transform(F.sequence(F.lit(0), end - x["at"] - 1), lambda k: F.when(k == 0, x["value"]).otherwise(F.xxhash64(x["value"], k)))

        return bound(first, lambda runs: F.flatten(F.transform(runs, lambda x, i: each(x, F.coalesce(F.get(runs, i + 1)["at"], F.size(ordered))))))

    return bound(F.array_sort(items), repeats)


def weighted_similarity(x: str, y: str) -> Column:
    """Shared over all items of two arrays from ``numbered``."""
    shared = F.size(F.array_intersect(x, y))
    return F.try_divide(shared, F.size(x) + F.size(y) - shared)


def quoted_items(
    docs: DataFrame, items: DataFrame, item_id: str = "item_id", item_text: str = "text", text: str = "text", carry: tuple[str, ...] = ("doc_id",),
    similarity: float = 0.8,
) -> DataFrame:
    """One row for each item that a row of ``docs`` quotes: the columns ``carry``,
    ``item_id``, ``window_start`` (in words), ``window_words`` and
    ``similarity`` of the most similar window that a shared shingle aligns with the item.

    Null and empty texts quote nothing. Items of fewer than five words are too
    short to tell a quotation from chance and are never reported. Equal rows of
    ``docs`` with equal ``carry`` give one row.
    """
    known = items.select(F.col(item_id).alias("item_id"), plain_words(F.col(item_text)).alias("item_words"))
    known = known.filter(F.size("item_words") >= WIDTH).withColumn("item_shingles", shingles("item_words"))
    known = known.withColumns({"item_print": simhash("item_words"), "item_numbered": numbered(F.col("item_shingles"))})
    # Written first: filters that Spark infers would otherwise split an item into words again for each of its words.
    known = written(known.withColumn("n", F.size("item_words")).drop("item_words"), "known-items")
    anchors = known.select("item_id", "n", F.posexplode("item_shingles").alias("offset", "shingle"))

    wanted = [row[0] for row in anchors.select("shingle").distinct().collect()]
    reach = max(anchors.agg(F.max("n")).first()[0] or 0, WIDTH)
    source = docs.select(F.struct(*carry).alias("row"), plain_words(F.col(text)).alias("words")).withColumn("all", shingles("words"))
    passes = [wanted[i : i + SHINGLES_PER_PASS] for i in range(0, len(wanted), SHINGLES_PER_PASS)] or [[]]
    parts = None
    for some in passes:
        at = F.transform("all", lambda h, i: F.when(h.isin(some) if some else F.lit(False), F.struct(h.alias("shingle"), i.alias("at"))))
        found = source.withColumn("hits", F.array_compact(at))
        # A window that starts in one stretch of the text ends in it or the next.
        stretches = lambda x: F.array(F.floor((x["at"] - reach) / reach).cast("int"), F.floor(x["at"] / reach).cast("int"))
        near = F.array_distinct(F.flatten(F.transform("hits", stretches)))
        stretch = lambda i: F.struct(i.alias("stretch"), F.slice("words", i * reach + 1, 2 * reach).alias("near"))
        found = found.withColumn("stretches", F.transform(F.filter(near, lambda i: i >= 0), stretch))
        part = rows_where(found.select("row", F.xxhash64("words").alias("text"), "hits", "stretches"), F.size("hits") > 0)
        parts = part if parts is None else parts.unionAll(part)
    parts = written(parts, "shared-shingles")

    start = F.greatest(F.col("at") - F.col("offset"), F.lit(0))
    hits = parts.select("row", "text", F.inline("hits")).join(anchors, "shingle")
    starts = hits.select("row", "text", "item_id", start.alias("window_start"), "n").distinct().withColumn("stretch", F.floor(F.col("window_start") / reach).cast("int"))
    windows = starts.join(parts.select("row", "text", F.inline("stretches")), ["row", "text", "stretch"])
    window = F.slice("near", F.col("window_start") - F.col("stretch") * reach + 1, F.col("n"))
    windows = windows.select("row", "item_id", "window_start", window.alias("window")).withColumn("print", simhash("window"))
    near = windows.join(known.select("item_id", "item_print", "item_numbered"), "item_id")
    near = rows_where(near, F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
    scored = near.withColumn("window_numbered", numbered(shingles("window"))).withColumn("similarity", weighted_similarity("window_numbered", "item_numbered"))
    best = F.max(F.struct("similarity", (-F.col("window_start")).alias("back"), F.size("window").alias("n"))).alias("best")
    return (
        rows_where(scored, F.col("similarity") >= similarity)
        .groupBy("row", "item_id")
        .agg(best)
        .select("row.*", "item_id", (-F.col("best.back")).alias("window_start"), F.col("best.n").alias("window_words"), "best.similarity")
    )


def without_quotations(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text quotes no item, with all their columns."""
    mark = "_text_hash"
    marked = docs.withColumn(mark, F.xxhash64(text))
    quoting = quoted_items(marked, items, text=text, carry=(mark,)).select(mark).distinct()
    return marked.join(quoting, mark, "left_anti").drop(mark)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items quoted in the documents of a corpus folder."""
    return quoted_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
