"""Secrets found through the trigram index, against Python's own regular expressions. All secrets here are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from perilmart.llm import secret_scan
from perilmart.llm.secret_scan import BASE, RULES, Rule, trigram_sets


#: Any length is matched, and too short matches are dropped without another try.
PLAIN = {"access": Rule("access", "AKIA[A-Z0-9]+", 0, 20), "hex": Rule("hex", "[0-9a-f]+", 0, 24)}


def plain_spans(text, rules):
    """(start, kind, end) by searching the whole text with every rule."""
    found = []
    for place, rule in enumerate(PLAIN.get(r.kind, r) for r in rules):
        for m in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(m[rule.value]) >= rule.at_least:
                found.append((m.start(), place, rule.kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def made_up_texts():
    rng = random.Random(4)
    pieces = [
        "password = hunter22x", 'Api_Key: "ab/c+d=e_f"', "TOKEN=abc", "secret'  :  'x.y-z_1", "passwd:=12345678", "apikey=====", "token token=token=abcdef",
        "AKIA" + "Q7" * 8, "AKIA123", "AKIAKIA" + "Z" * 14, "0123456789abcdef" * 2, "deadbeef" * 2, "a" * 23, "a" * 24, "-----BEGIN RSA PRIVATE KEY-----",
        "ghp_" + "aB3" * 12, "xoxb-1234567890-abc", "eyJhbGciOiJI.eyJzdWIiOiIx.c2lnbmF0dXJl", "é漢\U0001f600", "to ken = abcdefg", "\n", "pass word", "sk_live_" + "0a" * 9,
    ]
    texts = [None, "", " ", *pieces, "password: abcdef " * 3000, "Key apiKey=abcdefg", "x" * 200_000 + "secret=abcdefg"]
    return texts + ["".join(rng.choice(pieces) + rng.choice(["", " ", ",", "é"]) for _ in range(rng.randrange(1, 12))) for _ in range(150)]


def test_trigrams_follow_from_the_expression():
    assert trigram_sets("AKIA[A-Z]+") == [frozenset({"aki", "kia"})]
    assert trigram_sets("(token|key)=") == [frozenset({"en=", "ken", "oke", "tok"}), frozenset({"ey=", "key"})]
    assert trigram_sets("ab?cd") == [frozenset({"abc", "bcd"}), frozenset({"acd"})]
    assert trigram_sets("(abc)+x*(?:def){2}") == [frozenset({"abc", "def"})]
    assert trigram_sets("[0-9a-f]+") == trigram_sets("(abc)?d") == trigram_sets("a.b.c") == trigram_sets("(abc|d)") == []


@pytest.mark.parametrize("rules", [RULES, BASE[:1], BASE[2:]])
def test_same_spans_as_a_full_scan(spark, rules):
    texts = made_up_texts()
    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:40], "doc_id long, text string, key string").repartition(4)
    found = {}
    keys = {r.k: r.doc_id for r in docs.selectExpr("doc_id", "xxhash64(doc_id, text) k").collect()}
    order = [r.kind for r in rules]
    for r in secret_scan.find_secrets(docs, rules=rules).collect():
        assert texts[keys[r.key]][r.start : r.end] == r.value
        found.setdefault(keys[r.key], []).append((r.start, order.index(r.kind), r.kind, r.end))
    got = {i: [(kind, a, b) for a, _, kind, b in sorted(spans)] for i, spans in found.items()}
    assert got == {i: spans for i, text in enumerate(texts) if (spans := plain_spans(text, rules))}


def test_one_row_for_each_document(spark, tmp_path):
    texts = made_up_texts()
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in secret_scan.document_secrets(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        joined = lambda rules: ",".join(f"{kind}:{a}:{b}" for kind, a, b in plain_spans(text, rules))
        assert rows[i].spans == joined(RULES) and rows[i].base_sha256 == hashlib.sha256(joined(BASE).encode()).hexdigest()
        assert [rows[i][f"n_{r.kind}"] for r in BASE] == [joined(BASE).count(f"{r.kind}:") for r in BASE]
    assert secret_scan.find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
