"""Decode HTML character references, such as ``&eacute;`` and ``&#233;``, in the JVM."""

from __future__ import annotations

import json
import sys
from html import unescape
from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortflow.llm.expressions import bind

_REFERENCE = r"^&(#[0-9]{1,8}|#[xX][0-9A-Fa-f]{1,7}|[A-Za-z][A-Za-z0-9]{1,7});"
_NAMED = {name: unescape(f"&{name};") for name in (*name2codepoint, "apos")}

# Browsers interpret these code points as Windows-1252, not as control characters.
_WINDOWS_NUMBERS = range(128, 160)
_WINDOWS_CHARACTERS = "".join(
    unescape(f"&#{code_point};") for code_point in _WINDOWS_NUMBERS
)
_SURROGATES = (0xD800, 0xDFFF)


def decode_references(text: Column) -> Column:
    """Decode numeric references and HTML 4 named references in ``text`` in a single pass.

    Unknown names and references without a semicolon are left unchanged. Invalid code points decode
    to U+FFFD, and references to the no-break space decode to a regular space.
    """

    def decode_leading_reference(segment: Column) -> Column:
        def replace_reference(name: Column) -> Column:
            character = F.replace(_decode_reference(name), F.lit("\xa0"), F.lit(" "))
            return F.concat(character, F.substr(segment, F.length(name) + 3))

        return F.coalesce(
            bind(F.regexp_extract(segment, _REFERENCE, 1), replace_reference), segment
        )

    decoded = F.array_join(
        F.transform(F.split(text, "(?=&)"), decode_leading_reference), ""
    )
    return F.when(text.contains("&"), decoded).otherwise(text)


def _decode_reference(name: Column) -> Column:
    """Decode the text between ``&`` and ``;``, returning null if it is not recognised."""
    digits = F.translate(name, "#xX", "")
    code_point = (
        F.when(name.ilike("#x%"), F.conv(digits, 16, 10)).otherwise(digits).cast("int")
    )
    entity_map = F.from_json(F.lit(json.dumps(_NAMED)), "map<string, string>")
    return F.when(
        name.startswith("#"), bind(code_point, _decode_numeric_reference)
    ).otherwise(entity_map[name])


def _decode_numeric_reference(number: Column) -> Column:
    first = _WINDOWS_NUMBERS[0]
    last = _WINDOWS_NUMBERS[-1]
    cp1252_char = F.substring(F.lit(_WINDOWS_CHARACTERS), number - first + 1, 1)
    return (
        F.when(number.between(first, last), cp1252_char)
        .when(~number.between(1, sys.maxunicode) | number.between(*_SURROGATES), "�")
        .otherwise(F.decode(F.unhex(F.lpad(F.hex(number), 8, "0")), "UTF-32"))
    )
