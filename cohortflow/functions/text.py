"""Normalisation of client-supplied text. Trimming removes only spaces, not tabs or line breaks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortflow.functions.numbers import as_column


def lower_trimmed(text: Column | str) -> Column:
    return F.lower(F.trim(text))


def upper_trimmed(text: Column | str) -> Column:
    return F.upper(F.trim(text))


def trimmed_or_null(text: Column | str) -> Column:
    return F.nullif(F.trim(text), F.lit(""))


def lookup(text: Column | str, mapping: Mapping[str, object]) -> Column:
    """Look up ``text`` in a small mapping, returning null if no key matches."""
    return F.coalesce(
        *(F.when(as_column(text) == key, value) for key, value in mapping.items())
    )
