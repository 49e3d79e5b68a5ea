"""Choosing labelled rows to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: str, divisor: int) -> Column:
    """CRC-32 of the id's digits modulo ``divisor``: a fixed way to hold rows out."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor


def balanced_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label (all, if it has fewer), chosen by a
    hash of ``key``, so the same rows are drawn however the table is split.
    Rows without a label are left out."""
    labelled = rows.filter(F.col(label).isNotNull())
    counts = labelled.groupBy(label).count().collect()
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000))
    chosen = F.lit(False)
    for value, count in counts:
        chosen = chosen | ((F.col(label) == value) & (draw < 1_000_000 * per_label / count))
    return labelled.filter(chosen)
