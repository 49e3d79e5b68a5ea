"""Counts and digests of personal data against plain regular expressions, on texts made up for the test."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from perilmart.llm import personal_data


def passes_luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def digits(value):
    return re.sub("[^0-9]", "", value)


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(part) <= 255 for part in x.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 13 <= len(digits(x)) <= 19 and passes_luhn(digits(x))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15),
}


def plain(text):
    found = {kind: [m for m in re.finditer(pattern, text or "") if valid(m[0])] for kind, (pattern, valid) in KINDS.items()}
    listed = ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, matches in found.items() for m in matches)
    return *map(len, found.values()), hashlib.sha256(listed.encode()).hexdigest()


def test_counts_and_digests_equal_plain_matching(spark, tmp_path):
    rng = np.random.default_rng(8)
    parts = ["a.b@c.org", "x@y", "@", "1.2.3.4", "10.0.0.256", "0001.2.3.4", "4111 1111 1111 1111", "378282246310005", "4111-1111-1111-1112", "+1 (555) 010-9999",
             "+44 20 7946 0958", "+123", "+", ".", "-", " ", "  ", "\n", "é", "\U0001f600", "12", "7", "word", "(", ")"]
    texts = [None, "", *("".join(rng.choice(parts, rng.integers(1, 12))) for _ in range(600))]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = personal_data.document_spans(spark, str(tmp_path)).collect()
    found = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in rows}
    wrong = [(text, found[i], plain(text)) for i, text in enumerate(texts) if found[i] != plain(text)]
    assert len(rows) == len(texts) and not wrong, wrong[:5]
