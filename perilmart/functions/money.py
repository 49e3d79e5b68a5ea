"""Exact decimal arithmetic on optional amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def add_present(a: Column, b: Column) -> Column:
    """a + b where a missing operand is skipped; null only when both are."""
    return F.coalesce(a + b, a, b)
