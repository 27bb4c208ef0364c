"""Helpers for unpivoting rows from wide to long format."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_struct(**fields: object) -> Column:
    """Build a struct from columns and literals, using the keywords as field names."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def explode_records(records: Iterable[Column]) -> Column:
    """Generator function: emit one row per struct, with its fields as columns."""
    return F.inline(F.array(*records))
