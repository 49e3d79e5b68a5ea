"""Aligned tokens against a plain comparison of all byte ranges, on made-up texts."""

from __future__ import annotations

import collections
import hashlib
import os

import numpy as np
import pytest

from perilmart.llm import token_alignment
from perilmart.llm.token_alignment import PerfectHash, tokenizers

FOLDER = os.environ["TOKENIZER_DIR"]


def spans(ids, table):
    at = 0
    for i in ids:
        yield i, at, (at := at + len(table[i]))


def plain(texts):
    """Per text: (tokens of a, of b, groups, links)."""
    both, found = tokenizers(FOLDER), []
    for text in texts:
        whole = b" " + (text or "").encode()
        a = list(spans(both.slow.encode(" " + (text or ""), add_special_tokens=False).ids, both.a_bytes))
        b = list(spans(both.pieces.encode(text or ""), both.b_bytes))
        joined = [b"".join(table[i] for i, *_ in side) for side, table in ((a, both.a_bytes), (b, both.b_bytes))]
        if not text or joined != [whole, whole]:
            found.append((0, 0, [], []))
            continue
        cuts = sorted({x[2] for x in a} & {x[2] for x in b})
        groups = [[[x[0] for x in side if low < x[2] <= high] for side in (a, b)] for low, high in zip([0, *cuts], cuts)]
        found.append((len(a), len(b), groups, [(x[0], y[0]) for x in a for y in b if x[2] == y[2]]))
    return found


def test_links_equal_a_comparison_of_all_ranges(spark):
    texts = [None, "", " ", "a", "The quick brown fox, it's 1234567 o'clock.\n\n  Two  spaces\t", "a▁b", "<s> <|endoftext|> <0x41>", "é漢字\U0001f600 naïve \x00 \x7f",
             "unbelievable tokenization misalignments " * 12, "word " * 100, "word " * 100, "<unk>", "  lead"]
    docs = spark.createDataFrame([(i, x, "clash") for i, x in enumerate(texts)], "doc_id long, text string, links string").repartition(3)
    expected = plain(texts)
    counts = collections.Counter(link for *_, links in expected for link in links)
    best = collections.defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    rows = {r.doc_id: r for r in token_alignment.align_tokens(docs, FOLDER).collect()}
    assert len(rows) == len(texts)
    for i, (n_a, n_b, groups, links) in enumerate(expected):
        listed = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        digest = hashlib.sha256(listed.encode()).hexdigest() if groups else ""
        numbers = n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links)
        assert tuple(rows[i]) == (i, *numbers, digest), texts[i]
    assert any(g != [1, 1] for *_, groups, _ in expected for g in [[len(side) for side in x] for x in groups])
    assert token_alignment.align_tokens(docs.limit(0), FOLDER).count() == 0


def test_long_texts_use_the_same_tokens(monkeypatch):
    both = tokenizers(FOLDER)
    text = "Some  words\n\n, 'tis 12 naïve \U0001f600 " * 20
    fast = both.a_ids(text)
    monkeypatch.setattr(token_alignment, "LONG_TEXT", 10)
    assert both.a_ids(text) == fast
    assert len(both.a_ids(" " * 1_200_000)) > 0


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 50_000])
def test_hash_is_minimal_and_knows_its_keys(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 1 << 31, n))
    hashed = PerfectHash.build(keys)
    assert sorted(hashed.numbers(keys)) == list(range(len(keys)))
    assert (hashed.keys[hashed.numbers(keys)] == keys).all()
    with pytest.raises(KeyError):
        hashed.numbers(np.array([1 << 40]))
