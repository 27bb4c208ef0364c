"""Column expressions for text, URLs and arrays, using only built-in Spark functions."""

from __future__ import annotations

import operator
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"

_WORD = r"[^\x20\x09-\x0D]+"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression inside a lambda for every array element, which makes
    processing long texts quadratic. Binding it to a lambda variable reduces each use to a lookup.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace. Null text returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD), 0)


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("bigint")


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lower-casing A-Z.

    Returns an empty string if the URL is null or has no ``://``.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1)
    return ascii_lower(host)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an array's inclusive prefix scan with an associative ``combine`` (sum by default).

    Each pass doubles the range that an element covers, so n elements take O(n log n) steps.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return bind(
        values,
        lambda array: F.aggregate(_powers_of_two(F.size(array)), array, scan_step),
    )


def sorted_contains(array: Column, value: Column) -> Column:
    """Check an ascending array for ``value`` using binary search. A null array returns false."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(array, index + step) <= value, index + step).otherwise(
            index
        )

    index = F.aggregate(F.reverse(_powers_of_two(F.size(array))), F.lit(0), advance)
    return F.get(array, index).eqNullSafe(value)


def _powers_of_two(limit: Column) -> Column:
    """Return an array of the powers of two from 1 up to ``limit``."""
    n_bits = F.length(F.bin(F.greatest(limit, F.lit(1))))
    return F.transform(
        F.sequence(F.lit(0), n_bits - 1), lambda bit: F.pow(2.0, bit).cast("int")
    )
