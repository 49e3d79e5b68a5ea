"""Quality rules as weak supervision.

Each rule looks at one statistic of a text and votes that the text is good,
votes that it is bad, or abstains. How often each rule votes which way on good
and on bad texts is estimated by expectation-maximisation from the votes alone,
over the counts of the vote combinations in the whole corpus. A text is kept if
its posterior probability of being good reaches a threshold, so one doubtful
statistic does not condemn a text that the other rules vouch for.

Everything per text is a Spark expression. The estimation sees one row per
combination of votes: at most 3 to the number of rules, whatever the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perilmart.llm import wording
from perilmart.session import job_dir

GOOD, BAD, ABSTAIN = 1, 0, 2
MIN_WORDS = 50
MAX_FALSE_ALARMS = 0.002


@dataclass(frozen=True)
class Rule:
    """Votes bad from ``bad`` on, good up to ``good``, and abstains in between."""

    name: str
    value: Column
    good: float
    bad: float

    def vote(self) -> Column:
        value = F.coalesce(self.value, F.lit(0.0))
        return F.when(value >= self.bad, BAD).when(value <= self.good, GOOD).otherwise(ABSTAIN)


def rules() -> list[Rule]:
    per_word = lambda name: F.try_divide(F.col(name), F.col("n_words"))
    mean_length = per_word("word_chars")
    return [
        Rule("symbols", per_word("n_symbols"), 0.02, 0.1),
        Rule("exclamations", per_word("n_exclamations"), 0.05, 0.25),
        Rule("capitals", F.try_divide(F.col("n_capitals"), F.col("word_chars")), 0.15, 0.4),
        Rule("repeated_windows", per_word("n_repeat_words"), 0.1, 0.3),
        Rule("repeated_lines", F.try_divide(F.col("n_dup_lines"), F.col("n_lines")), 0.1, 0.5),
        Rule("word_length", F.abs(mean_length - 6.0), 2.5, 4.0),
        Rule("brevity", -F.col("n_words").cast("double"), -100.0, -float(MIN_WORDS) + 1),
    ]


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace column ``text`` by its statistics; the other columns stay.

    Columns of ``docs`` named like a statistic are replaced. A null text counts
    as empty: all its statistics are 0.
    """
    body = F.col(text)
    counted = docs.withColumns(
        {
            "_tokens": wording.words(body),
            "n_symbols": wording.count_of(body, "#*$%&|<>"),
            "n_exclamations": wording.count_of(body, "!"),
            "n_capitals": wording.count_of(body, r"\p{Lu}"),
            "n_lines": wording.count_lines(body),
            "n_dup_lines": wording.repeated_lines(body),
        }
    )
    counted = counted.withColumns(
        {"n_words": F.size("_tokens").cast("long"), "word_chars": F.length(F.array_join("_tokens", "")).cast("long")}
    )
    counted = wording.with_repeated_window_words(counted, "_tokens", "n_repeat_words").drop("_tokens")
    return counted


def failed_outright() -> Column:
    """Too short, or more than half of its words in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclass(frozen=True)
class VoteModel:
    """``log_odds[rule][vote]`` moves the log odds of a good text away from ``prior``."""

    prior: float
    log_odds: tuple[tuple[float, float, float], ...]

    def probability(self) -> Column:
        total = F.lit(self.prior)
        for rule, weight in zip(rules(), self.log_odds):
            vote = rule.vote()
            total = total + F.when(vote == BAD, weight[BAD]).when(vote == GOOD, weight[GOOD]).otherwise(weight[ABSTAIN])
        return 1.0 / (1.0 + F.exp(-total))


def fit(measured: DataFrame, rounds: int = 50) -> VoteModel:
    """Estimate the rules' accuracies from all rows of ``measured``.

    An empty table gives the model that the estimation starts from.
    """
    votes = [rule.vote().alias(f"v{i}") for i, rule in enumerate(rules())]
    counts = measured.select(*votes).groupBy(*(f"v{i}" for i in range(len(votes)))).count().collect()
    return _estimate([(tuple(row)[:-1], row["count"]) for row in counts], len(votes), rounds)


def _estimate(patterns: list[tuple[tuple[int, ...], int]], n_rules: int, rounds: int) -> VoteModel:
    """Two-class expectation-maximisation over counted vote combinations.

    Each rule has two rates among the texts on which it votes: false alarms on
    good texts and hits on bad ones. A good text hardly ever trips a rule, so
    false alarms are held at or below ``MAX_FALSE_ALARMS``; without that bound
    the likeliest split can be one kind of junk against all the rest. A rule
    never becomes evidence against its own votes, and abstaining says nothing.
    """
    share, false_alarms, hits = 0.8, [MAX_FALSE_ALARMS] * n_rules, [0.3] * n_rules

    def model() -> VoteModel:
        weights = []
        for alarm, hit in zip(false_alarms, hits):
            bad, good = math.log(alarm / hit), math.log((1 - alarm) / (1 - hit))
            weights.append(tuple({BAD: min(bad, 0.0), GOOD: max(good, 0.0), ABSTAIN: 0.0}[v] for v in range(3)))
        return VoteModel(math.log(share / (1 - share)), tuple(weights))

    total = sum(n for _, n in patterns)
    for _ in range(rounds if total else 0):
        current = model()
        good = 0.0
        votes_on = {c: [[0.001, 0.001] for _ in range(n_rules)] for c in (0, 1)}
        for votes, n in patterns:
            p = 1 / (1 + math.exp(-current.prior - sum(current.log_odds[r][v] for r, v in enumerate(votes))))
            good += n * p
            for r, v in enumerate(votes):
                if v != ABSTAIN:
                    votes_on[1][r][v] += n * p
                    votes_on[0][r][v] += n * (1 - p)
        share = min(max(good / total, 0.01), 0.99)
        rate = lambda c: [x[BAD] / (x[BAD] + x[GOOD]) for x in votes_on[c]]
        false_alarms = [min(max(x, 1e-5), MAX_FALSE_ALARMS) for x in rate(1)]
        hits = [min(max(x, 0.01), 0.9) for x in rate(0)]
    return model()


def with_verdict(measured: DataFrame, model: VoteModel, threshold: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``quality`` (posterior probability) and ``kept``."""
    return measured.withColumns({"base_failed": failed_outright(), "quality": model.probability()}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )


def good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text the rules keep, with their own columns only.

    Repeated rows are judged alike; a null or empty text is too short and goes.
    """
    row = docs.select(F.struct("*").alias("_row"), F.col(text).alias("_text"))
    measured = measure(row, "_text")
    model = fit(measured.drop("_row", "_text"))
    return wording.rows_where(with_verdict(measured, model), F.col("kept")).select("_row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for every document of a corpus folder.

    The statistics are written once and read back, both to estimate the rules'
    accuracies and to apply them.
    """
    saved = job_dir(spark, "text-statistics")
    measure(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).drop("text").write.parquet(saved)
    measured = spark.read.parquet(saved)
    return with_verdict(measured, fit(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )
