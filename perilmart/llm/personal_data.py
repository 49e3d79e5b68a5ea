"""Personal data in texts: found, scored and masked with column expressions.

A detector's regular expression proposes spans. A validator (Luhn, mod-97,
number ranges, digit counts) confirms or refuses each, and words just before
the span move its score. The four base kinds are reported whenever they are
valid; the others need a score of at least ``MIN_SCORE``. If a proposed card or
phone number fails, every part of it that starts and ends with a group of digits
may be one, so numbers side by side are still found.

The expressions never rescan a long run of characters from each of its
positions: they start only where a run starts or the last match ended. Runs of
numbers are scanned once from left to right, so a text that is a table of
numbers takes time in proportion to its length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perilmart.llm.wording import bound

MIN_SCORE = 0.5
CUE_SCORE = 0.3
#: Characters before a span in which a cue counts.
CUE_REACH = 40
#: Items of a scan whose results are gathered together.
_BLOCK = 256
_PARTS = "array<struct<start:bigint,end:bigint,value:string,gap:string>>"
_SPAN = "struct<start:bigint,end:bigint,value:string,before:string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _sum(items: Column) -> Column:
    return F.aggregate(items, F.lit(0), lambda total, x: total + x)


def passes_luhn(value: Column) -> Column:
    """13 to 19 digits whose Luhn sum is a multiple of ten."""
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.length(_digits(value)).between(13, 19) & (_sum(doubled) % 10 == 0)


def passes_mod97(value: Column) -> Column:
    """An account number whose first four characters, moved to its end, leave 1 modulo 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))
    numbers = F.transform(F.split(moved, ""), lambda c: F.conv(c, 36, 10).cast("int"))
    rest = F.aggregate(numbers, F.lit(0), lambda r, n: (F.when(n > 9, r * 100).otherwise(r * 10) + n) % 97)
    return F.length(plain).between(15, 34) & (rest == 1)


def _address_parts(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda x: F.length(F.regexp_replace(x, "^0+", "")).between(0, 3) & (F.coalesce(x.try_cast("int"), F.lit(0)) <= 255))


def _phone_digits(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


def _always(value: Column) -> Column:
    return F.lit(True)


def _scanned(items: Column, start: Column, step: Callable[[Column, Column], Column], out: str) -> Column:
    """What a scan of ``items`` from left to right gives out.

    ``step(state, item)`` returns the next state, a struct of one long, and an
    array of ``out`` for this item. Results are gathered in blocks, so that a
    long scan does not copy all it has found for every item.
    """
    nothing = F.array().cast(f"array<{out}>")

    def one(state: Column, item: Column) -> Column:
        return bound(step(state["at"], item), lambda new: F.struct(new["at"].alias("at"), F.concat(state["found"], new["found"]).alias("found")))

    def block(items: Column, state: Column, number: Column) -> Column:
        begin = F.struct(state["at"].alias("at"), nothing.alias("found"))
        part = F.slice(items, number * _BLOCK + 1, F.lit(_BLOCK))
        return F.aggregate(part, begin, one, lambda x: F.struct(x["at"].alias("at"), F.concat(state["found"], F.array(x["found"])).alias("found")))

    def scan(items: Column) -> Column:
        begin = F.struct(start.cast("long").alias("at"), F.array().cast(f"array<array<{out}>>").alias("found"))
        blocks = F.sequence(F.lit(0), F.floor(F.size(items) / _BLOCK).cast("int"))
        return F.aggregate(blocks, begin, lambda state, number: block(items, state, number), lambda x: F.flatten(x["found"]))

    return bound(items, scan)


def _card_parts(value: Column) -> Column:
    """Card numbers in a run of digit groups, none overlapping: first those of four groups of four, then from left to right.

    Each has ``gap``, the text between the last one and it.
    """
    fours = r"^[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}$"
    sizes = (16, 15, 14, 13, 19, 18, 17)
    candidate = "struct<start:bigint,end:bigint,value:string,first:int,four:boolean>"

    def from_group(at: Column, group: Column) -> Column:
        """Candidates that start with this group; ``rest`` holds up to 20 digits from there."""
        end = at + F.length(group["text"])
        start = end - F.length(F.ltrim(group["text"], F.lit(" -")))
        found = F.array(*(F.regexp_extract(group["rest"], rf"^[0-9](?:[\x20-]?[0-9]){{{n - 1}}}(?![0-9])", 0) for n in sizes))
        cards = F.transform(
            F.filter(found, lambda x: (x != "") & passes_luhn(x)),
            lambda x: F.struct(start.alias("start"), (start + F.length(x)).alias("end"), x.alias("value"), group["first"].alias("first"), x.rlike(fours).alias("four")),
        )
        return F.struct(end.alias("at"), F.when(group["rest"].isNotNull(), cards).otherwise(F.array().cast(f"array<{candidate}>")).alias("found"))

    def keep_fours(end: Column, x: Column) -> Column:
        """Leaves out those of four groups that overlap an earlier one."""
        free = ~x["four"] | (x["start"] >= end)
        return F.struct(F.when(x["four"] & free, x["end"]).otherwise(end).alias("at"), F.when(free, F.array(x)).otherwise(F.slice(F.array(x), 1, 0)).alias("found"))

    def keep_others(every: Column) -> Callable[[Column, Column], Column]:
        def step(end: Column, item: Column) -> Column:
            x = item["x"]
            # At most 19 groups can start inside a number, with as many candidates each as there are sizes.
            later = F.slice(every, item["i"] + 2, F.lit(19 * len(sizes)))
            free = x["four"] | ((x["start"] >= end) & ~F.exists(later, lambda y: y["four"] & (y["start"] < x["end"])))
            return F.struct(F.when(free, x["end"]).otherwise(end).alias("at"), F.when(free, F.array(x)).otherwise(F.slice(F.array(x), 1, 0)).alias("found"))

        return step

    def kept(every: Column) -> Column:
        numbered = F.transform(every, lambda x, i: F.struct(x.alias("x"), i.alias("i")))
        return _scanned(numbered, F.lit(0), keep_others(every), candidate)

    def with_gaps(groups: Column, cards: Column) -> Column:
        after = lambda x: x["first"] + F.size(F.split(x["value"], "[ -]"))

        def part(x: Column, i: Column) -> Column:
            last = F.when(i > 0, after(F.get(cards, i - 1))).otherwise(0)
            between = F.array_join(F.slice(groups, last + 1, x["first"] - last), "")
            gap = F.concat(between, F.regexp_extract(F.get(groups, x["first"]), "^[ -]?", 0))
            return F.struct(x["start"], x["end"], x["value"], gap.alias("gap"))

        return F.transform(cards, part)

    def parts(groups: Column) -> Column:
        rests = F.regexp_extract_all(value, F.lit(r"(?<![0-9])(?=([0-9](?:[\x20-]?[0-9]){12,19}))"), F.lit(1))
        rows = F.transform(F.arrays_zip(groups.alias("text"), rests.alias("rest")), lambda x, i: F.struct(x["text"].alias("text"), x["rest"].alias("rest"), i.alias("first")))
        every = _scanned(_scanned(rows, F.lit(0), from_group, candidate), F.lit(0), keep_fours, candidate)
        return bound(bound(every, kept), lambda cards: with_gaps(groups, cards))

    groups = F.regexp_extract_all(value, F.lit(r"[\x20-]?[0-9]+"), F.lit(0))
    return F.when(F.length(_digits(value)) > 13, bound(groups, parts)).otherwise(F.array().cast(_PARTS))


def _phone_part(value: Column) -> Column:
    """The phone number that a run of digit groups starts with: in the form +1 (234) 567-8901,
    or else as many groups as can belong to it, up to a blank if possible."""
    digits = r"\+[0-9](?:[\x20().-]*+[0-9]){8,14}"
    found = F.regexp_extract(value, rf"^(?:\+[0-9]{{1,3}}[\x20-]\([0-9]{{1,4}}\)[\x20-][0-9]{{3}}[\x20-][0-9]{{4}}|{digits}(?=\x20)|{digits}(?![0-9]))", 0)
    part = F.struct(F.lit(0).cast("long").alias("start"), F.length(found).cast("long").alias("end"), found.alias("value"), F.lit("").alias("gap"))
    return F.when(found != "", F.array(part)).otherwise(F.array().cast(_PARTS))


@dataclass(frozen=True)
class Detector:
    kind: str
    pattern: str
    valid: Callable[[Column], Column] = _always
    base: bool = False
    parts: Callable[[Column], Column] | None = None
    score: float = 0.6
    cues: str = ""


DETECTORS = (
    Detector("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", base=True, score=0.9),
    Detector("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _address_parts, base=True, cues="ip|address|host|server"),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", passes_luhn, base=True, parts=_card_parts, score=0.8, cues="card|visa|credit|debit|payment"),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _phone_digits, base=True, parts=_phone_part, cues="phone|call|tel|mobile|fax"),
    Detector("iban", r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![0-9A-Za-z])", passes_mod97, score=0.9),
    Detector("secret", r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,64}(?![0-9A-Za-z])", score=0.3, cues="token|secret|password|passwd|key"),
    Detector("identity", r"(?<![0-9A-Za-z])[A-Z]{1,2}[0-9]{6,9}(?![0-9A-Za-z])", score=0.3, cues="passport|licence|license|identity"),
)


def _located(text: Column, matches: Column, pattern: str) -> Column:
    """The matches with their positions in code points, found by adding up the
    lengths of the matches and of the text between them."""
    between = F.slice(F.split(text, pattern, -1), 1, F.size(matches))
    steps = F.zip_with(between, matches, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))

    def step(at: Column, x: Column) -> Column:
        start = at + F.length(x["gap"])
        end = start + F.length(x["match"])
        span = F.struct(start.alias("start"), end.alias("end"), x["match"].alias("value"), F.right(x["gap"], F.lit(CUE_REACH)).alias("before"))
        return F.struct(end.alias("at"), F.array(span).alias("found"))

    return F.when(F.size(matches) == 0, F.array().cast(f"array<{_SPAN}>")).otherwise(_scanned(steps, F.lit(0), step, _SPAN))


def _all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _rescued(detector: Detector, spans: Column) -> Column:
    """Valid parts of refused spans."""

    def inside(span: Column) -> Column:
        return F.transform(
            detector.parts(span["value"]),
            lambda x: F.struct(
                (span["start"] + x["start"]).alias("start"), (span["start"] + x["end"]).alias("end"), x["value"].alias("value"), span["before"].alias("before")
            ),
        )

    return F.flatten(F.transform(F.filter(spans, lambda x: ~detector.valid(x["value"])), inside))


def _score(detector: Detector, span: Column) -> Column:
    if not detector.cues:
        return F.lit(detector.score)
    cued = F.lower(span["before"]).rlike(rf"(?:{detector.cues})[^\n]*$")
    return F.lit(detector.score) + F.when(cued, CUE_SCORE).otherwise(0.0)


def with_spans(docs: DataFrame, text: str = "text", out: str = "found") -> DataFrame:
    """Add ``out``: a struct with one array of spans for each kind, and
    ``card_more`` and ``phone_more`` for spans found inside refused ones.

    A span has ``start`` and ``end`` (code points, end exclusive), ``value``
    and ``score``. A null text holds none. An existing column ``out`` is
    replaced; other columns stay.
    """
    matches, spans = "_{}_matches", "_{}_spans"
    body = F.coalesce(F.col(text), F.lit(""))
    df = docs.withColumns({matches.format(d.kind): _all(body, d.pattern) for d in DETECTORS})
    df = df.withColumns({spans.format(d.kind): _located(body, F.col(matches.format(d.kind)), d.pattern) for d in DETECTORS})
    fields = []
    for d in DETECTORS:
        scored = lambda span: span.dropFields("before").withField("score", _score(d, span))
        found = F.col(spans.format(d.kind))
        kept = F.transform(F.filter(found, lambda x: d.valid(x["value"])), scored)
        fields.append((kept if d.base else F.filter(kept, lambda x: x["score"] >= MIN_SCORE)).alias(d.kind))
        if d.parts:
            fields.append(F.transform(_rescued(d, found), scored).alias(f"{d.kind}_more"))
    temporary = [name.format(d.kind) for d in DETECTORS for name in (matches, spans)]
    return df.withColumn(out, F.struct(*fields)).drop(*temporary)


def _listed(kinds: list[str], found: str) -> Column:
    """``kind:start:end`` of all spans of the kinds, joined with commas."""
    parts = [F.transform(F.col(found)[k], lambda x: F.concat_ws(":", F.lit(k), x["start"], x["end"])) for k in kinds]
    return F.array_join(F.concat(*parts), ",")


def _replaced(text: Column, matches: Column, pattern: str, new: Callable[[Column, Column], Column]) -> Column:
    """``text`` with each match turned into ``new(match, text between it and the last one)``."""
    pieces = F.zip_with(
        F.split(text, pattern, -1), matches, lambda gap, match: F.concat(gap, F.when(match.isNull(), "").otherwise(new(match, gap)))
    )
    return F.when(F.size(matches) > 0, F.array_join(pieces, "")).otherwise(text)


def masked(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every valid span in ``text`` replaced by its kind, like ``<EMAIL>``.

    Kinds are masked one after another in the order of ``DETECTORS``, each in
    the text that the one before left. A null text stays null; rows and the
    other columns are unchanged.
    """
    step = "_masked_matches"
    for d in DETECTORS:
        tag = F.lit(f"<{d.kind.upper()}>")

        def inside(match: Column) -> Column:
            if not d.parts:
                return match
            after = lambda parts: F.substr(match, F.coalesce(F.get(parts, F.size(parts) - 1)["end"], F.lit(0)).cast("int") + 1)
            return bound(d.parts(match), lambda parts: F.concat(F.array_join(F.transform(parts, lambda x: F.concat(x["gap"], tag)), ""), after(parts)))

        def masked_match(match: Column, gap: Column) -> Column:
            good = d.valid(match)
            if not d.base:
                good = good & (_score(d, F.struct(F.right(gap, F.lit(CUE_REACH)).alias("before"))) >= MIN_SCORE)
            return F.when(good, tag).otherwise(inside(match))

        docs = docs.withColumn(step, _all(F.col(text), d.pattern))
        docs = docs.withColumn(text, _replaced(F.col(text), F.col(step), d.pattern, masked_match))
    return docs.drop(step)


def document_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document of a corpus folder."""
    docs = with_spans(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).drop("text")
    base = [d.kind for d in DETECTORS if d.base]
    every = [name for d in DETECTORS for name in (d.kind, *([f"{d.kind}_more"] if d.parts else []))]
    return docs.select(
        "doc_id",
        *(F.size(F.col("found")[kind]).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(_listed(base, "found").cast("binary"), 256).alias("base_sha256"),
        _listed(every, "found").alias("spans"),
    )
