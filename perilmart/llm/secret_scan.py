"""Secrets in texts, found through an inverted index of trigrams.

Each rule is a regular expression. From its parse tree follows which trigrams a
text must have for it to match: one of several sets. The index lists, for each
such trigram, the texts that hold it. Intersecting these postings leaves few
candidate texts for a rule, and only on those does its expression run. A rule
without such trigrams (any run of hexadecimal digits, say) scans every text.

Texts are known by a hash of id and text, so repeated rows share their spans. An
index is a table (``build_index``): more rules that need no other trigrams can be
looked up in it later.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as op
from re import _parser as regex

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perilmart.session import written


@dataclass(frozen=True)
class Rule:
    """``pattern`` must mean the same in Java and Python. ``value`` is the group whose length counts."""

    kind: str
    pattern: str
    value: int = 0
    at_least: int = 0


BASE = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    # Of these, a shorter match can hold no longer one, so the length is part of the expression.
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}"),
)
#: Published formats of access tokens.
TOKENS = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,255}"),
    Rule("chat", r"xox[abps]-[A-Za-z0-9-]{10,255}"),
    Rule("payment", r"sk_live_[A-Za-z0-9]{16,255}"),
    Rule("signed", r"eyJ[A-Za-z0-9_-]{8,4096}\.eyJ[A-Za-z0-9_-]{8,4096}\.[A-Za-z0-9_-]{8,4096}"),
)
RULES = BASE + TOKENS

#: Largest character class that is read as alternatives, and most sets of literals kept for a rule.
_FEW, _MOST = 4, 200


def _literals(tree: Iterable) -> set[tuple[str, ...]]:
    """Every way to match, as the runs of fixed characters that it has to contain (``""`` between them: anything)."""
    ways = {("",)}
    for kind, value in tree:
        if kind is op.LITERAL:
            options = {(chr(value),)}
        elif kind is op.SUBPATTERN:
            options = _literals(value[3])
        elif kind is op.BRANCH:
            options = set().union(*map(_literals, value[1]))
        elif kind is op.IN and len(value) <= _FEW and all(k is op.LITERAL for k, _ in value):
            options = {(chr(c),) for _, c in value}
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
            least, most, inside = value
            once = _literals(inside)
            options = once if (least, most) == (1, 1) else {(*x, "") for x in once} if least else {("",), *once} if most == 1 else {("", "")}
        elif kind is op.AT:
            continue
        else:
            options = {("", "")}
        # The last run of what comes before goes on with the first of what follows.
        ways = {(*a[:-1], a[-1] + b[0], *b[1:]) for a, b in product(ways, options)}
        if len(ways) > _MOST:
            ways = {("", "")}
    return ways


def trigram_sets(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams of which a matching text holds at least one whole.

    Empty if some match needs no trigram, so that every text has to be scanned.
    """
    sets = {frozenset(run[i : i + 3].lower() for run in way for i in range(len(run) - 2)) for way in _literals(regex.parse(pattern))}
    return [] if frozenset() in sets else sorted((s for s in sets if not any(t < s for t in sets)), key=sorted)


def _key(doc_id: str, text: str) -> Column:
    return F.xxhash64(doc_id, text).alias("key")


def build_index(docs: DataFrame, trigrams: Sequence[str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Postings: one row for each of ``trigrams`` (lower-case) and text that holds it in any case, as ``trigram`` and ``key``."""
    lower = docs.select(_key(doc_id, text), F.lower(text).alias("lower"))
    held = F.filter(F.array(*(F.when(F.col("lower").contains(t), F.lit(t)) for t in trigrams)), lambda t: t.isNotNull())
    return written(lower.select("key", F.explode(held).alias("trigram")), "trigram-index")


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """``key`` and ``kinds``: the rules of which a text holds some set of trigrams whole.

    A text's postings lie together in the index, so they are counted before the shuffle.
    """
    sets = [(kind, i, t, len(s)) for kind, options in queries.items() for i, s in enumerate(options) for t in sorted(s)]
    names = ["kind", "option", "trigram", "size"]
    asked = index.sparkSession.range(1).select(F.inline(F.array(*(F.struct(*(F.lit(v).alias(n) for n, v in zip(names, row))) for row in sets))))
    found = index.join(F.broadcast(asked), "trigram").groupBy("key", "kind", "option", "size").agg(F.count_distinct("trigram").alias("n"))
    return found.filter(F.col("n") == F.col("size")).groupBy("key").agg(F.collect_set("kind").alias("kinds"))


def _matches(texts: DataFrame, rule: Rule, text: str) -> DataFrame:
    """All matches of a rule in order, as ``key``, ``kind``, ``place``, ``gap`` (characters since the one before) and ``value``."""
    found = texts.select("key", F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("found"), text).filter(F.size("found") > 0)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    pairs = F.arrays_zip(F.slice(gaps, 1, F.size("found")).alias("gap"), F.col("found").alias("value"))
    return found.select("key", F.lit(rule.kind).alias("kind"), F.posexplode(pairs).alias("place", "m")).select("key", "kind", "place", "m.gap", "m.value")


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row for each secret: ``key`` (``xxhash64`` of id and text), ``kind``, ``start``, ``end`` and ``value``.

    Positions count code points, ``end`` exclusive. A rule's matches are the
    leftmost ones that do not overlap; too short ones are dropped without another
    try. Null and empty texts have none, repeated rows have them once, and a
    text's length is not limited: its matches are rows, put in order by Spark.
    """
    queries = {rule.kind: trigram_sets(rule.pattern) for rule in rules}
    by_index = {kind: sets for kind, sets in queries.items() if sets}
    texts = docs.select(_key(doc_id, text), F.col(text).alias("text")).filter(F.col("text") != "")
    found = [_matches(texts, rule, "text") for rule in rules if rule.kind not in by_index]
    if by_index:
        vocabulary = sorted(set().union(*(s for sets in by_index.values() for s in sets)))
        index = build_index(docs, vocabulary, doc_id, text)
        # Texts without the rarest trigram of any set are no candidates and need not move.
        held = dict(index.groupBy("trigram").count().collect())
        rarest = {min(s, key=lambda t: (held.get(t, 0), t)) for sets in by_index.values() for s in sets}
        near = texts.filter(reduce(lambda a, b: a | b, (F.lower("text").contains(t) for t in sorted(rarest))))
        chosen = written(near.join(candidates(index, by_index), "key"), "secret-candidates")
        found += [_matches(chosen.filter(F.array_contains("kinds", r.kind)), r, "text") for r in rules if r.kind in by_index]
    matches = reduce(DataFrame.unionAll, found).dropDuplicates(["key", "kind", "place"])
    so_far = Window.partitionBy("key", "kind").orderBy("place")
    ends = matches.withColumn("end", F.sum(F.col("gap") + F.length("value")).over(so_far))
    long_enough = reduce(
        lambda rest, r: F.when(F.col("kind") == r.kind, F.length(F.regexp_extract("value", r.pattern, r.value)) >= r.at_least).otherwise(rest), rules, F.lit(False)
    )
    return ends.filter(long_enough).select("key", "kind", (F.col("end") - F.length("value")).alias("start"), "end", "value")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of secrets in every document of a corpus folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    rank = F.array_position(F.array(*(F.lit(r.kind) for r in RULES)), F.col("kind"))
    span = F.struct("start", rank.alias("rank"), F.concat_ws(":", "kind", "start", "end").alias("span"))
    spans = find_secrets(docs).groupBy("key").agg(F.array_sort(F.collect_list(span)).alias("found"))
    listed = docs.select("doc_id", _key("doc_id", "text")).join(spans, "key", "left")
    found = F.coalesce("found", F.array().cast(spans.schema["found"].dataType))
    joined = lambda items: F.array_join(F.transform(items, lambda x: x["span"]), ",")
    return listed.select(
        "doc_id",
        *(F.size(F.filter(found, lambda x: x["rank"] == i)).cast("long").alias(f"n_{r.kind}") for i, r in enumerate(BASE, 1)),
        F.sha2(joined(F.filter(found, lambda x: x["rank"] <= len(BASE))).cast("binary"), 256).alias("base_sha256"),
        joined(found).alias("spans"),
    )
