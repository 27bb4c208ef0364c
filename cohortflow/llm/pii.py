"""Detection and masking of personally identifiable information (PII).

Regular expressions find candidate spans, validators such as the Luhn and mod-97 checksums confirm
them, and context words raise or lower their scores. It all runs in one projection, with no shuffle.

The patterns use possessive quantifiers and never restart inside a run that already failed to match,
so a megabyte of digits or letters is scanned in linear time without overflowing the stack.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.rows import named_struct
from cohortflow.llm.expressions import bind, prefix_scan

CONTEXT_CHARACTERS = 40
_SUPPORT, _DOUBT = 0.35, 0.25
_SPANS_SCHEMA = (
    "array<struct<start: int, rank: int, end: int, kind: string, score: double>>"
)

# Context words suggesting that a nearby value is a non-personal identifier or dummy data.
NEGATIVE_CONTEXT_WORDS = tuple(
    "dummy example invoice isbn order sample serial sku test version".split()
)

# Context words suggesting that a nearby value is an IP address, card number or phone number.
_NETWORK_WORDS = tuple("address client host ip login server".split())
_CARD_WORDS = tuple(
    "amex card carte credit debit karte mastercard tarjeta visa".split()
)
_PHONE_WORDS = tuple("call fax mobile phone tel telefon teléfono téléphone".split())

# Phone numbers without a country code, in North American, French and German formats.
_LOCAL_PHONES = (
    r"(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}",
    r"0[1-9](?:[ .][0-9]{2}){4}",
    r"0[1-9][0-9]{1,3}[ /][0-9]{6,8}",
)

# A payment card number in its printed format, with digits grouped 4-4-4-4 or 4-6-5.
_FORMATTED_CARD = (
    r"[2-6][0-9]{3}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})"
)
_IPV6_GROUP = r"[0-9A-Fa-f]{1,4}+(?!\w)"

# Spanish DNI check letters, indexed by the number modulo 23.
_DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    Leftmost, non-overlapping matches of ``pattern`` that pass ``is_valid`` get the base ``score``,
    which is boosted near a ``context`` word. ``trigger`` is a cheap regex prefilter: texts that do
    not match it are skipped.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    context: tuple[str, ...]
    trigger: str = "[0-9]"


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string passes the Luhn checksum used by payment cards."""

    def luhn_term(digit: Column, index: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda total, value: total + value) % 10 == 0


def mod_97(characters: Column) -> Column:
    """Compute an arbitrary-length number modulo 97, reading A-Z as 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.split(characters, ""), F.lit(0), update_remainder)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_ipv6(match: Column) -> Column:
    """Check for a host address range and either eight groups, or fewer with a single ``::``."""
    n_groups = F.size(F.split(match, ":+"))
    n_gaps = F.regexp_count(match, F.lit("::"))
    return (
        match.rlike(r"^[23Ff]\w{3}:")
        & (n_groups <= 8)
        & (n_gaps == (n_groups < 8).cast("int"))
    )


def _is_card(match: Column) -> Column:
    return F.length(_digits(match)).between(12, 19) & passes_luhn(_digits(match))


def _starts_with_card(match: Column) -> Column:
    """Validate only the card number, as a trailing expiry date or CVV would break the checksum."""
    return _is_card(F.regexp_extract(match, _FORMATTED_CARD, 0))


def _is_phone(match: Column) -> Column:
    return F.length(_digits(match)).between(9, 15)


def _is_iban(match: Column) -> Column:
    return (
        mod_97(F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)", "$2$1"))
        == 1
    )


def _is_us_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|0000$")


def _is_french_nir(match: Column) -> Column:
    number = F.left(_digits(match), F.lit(13))
    check_digits = F.right(match, F.lit(2))
    return 97 - mod_97(number) == check_digits.cast("int")


def _is_spanish_dni(match: Column) -> Column:
    """Validate the check letter. Foreign resident ids (NIE) use X, Y, Z for a leading 0, 1, 2."""
    number = F.left(F.translate(match, "XYZ-", "012"), F.lit(8)).cast("int")
    return F.substring(F.lit(_DNI_LETTERS), number % 23 + 1, 1) == F.right(
        match, F.lit(1)
    )


# European country codes by IBAN length.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE",
    24: "CZ ES RO SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    31: "MT",
}


def _iban_pattern() -> str:
    """Build the IBAN regex. Per-country lengths stop a spaced IBAN from consuming the next word."""
    spaced_patterns = (
        rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_LENGTHS.items()
    )
    return rf"(?<!\w)(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(spaced_patterns)}|[A-Z0-9]{{15,34}})(?!\w)"


# High-confidence recognizers: negative context never lowers them below the default threshold.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        0.9,
        ("contact", "correo", "courriel", "email", "mail"),
        trigger="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip,
        0.75,
        _NETWORK_WORDS,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card,
        0.8,
        _CARD_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        0.8,
        _PHONE_WORDS,
    ),
)

RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "card_details",
        rf"(?<![\w-]){_FORMATTED_CARD}(?:[ /][0-9]++)++",
        _starts_with_card,
        0.45,
        (*_CARD_WORDS, "cvc", "cvv", "exp", "expiry"),
    ),
    Recognizer(
        "ipv6",
        rf"(?<!\w){_IPV6_GROUP}(?:::?{_IPV6_GROUP}){{2,}}+",
        _is_ipv6,
        0.75,
        _NETWORK_WORDS,
    ),
    Recognizer(
        "iban",
        _iban_pattern(),
        _is_iban,
        0.85,
        ("account", "bank", "compte", "cuenta", "iban", "konto", "transfer"),
    ),
    Recognizer(
        "nir",
        r"(?<!\w)[12](?: ?[0-9]{2}){3}(?: ?[0-9]{3}){2} ?[0-9]{2}(?!\w)",
        _is_french_nir,
        0.45,
        ("insee", "nir", "sécu", "sécurité sociale"),
    ),
    Recognizer(
        "dni",
        r"(?<![\w-])(?:[0-9]|[XYZ]-?)[0-9]{7}-?[A-Z](?!\w)",
        _is_spanish_dni,
        0.45,
        ("dni", "identidad", "nie", "nif"),
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_us_ssn,
        0.45,
        ("social security", "ssn", "taxpayer"),
    ),
    Recognizer(
        "local_phone",
        rf"(?<![\w+.(-])(?<![0-9] )(?:{'|'.join(_LOCAL_PHONES)})(?![\w-])",
        _is_phone,
        0.3,
        (*_PHONE_WORDS, "cell"),
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Add the PII ``spans`` in ``text`` that score at least ``threshold``, and ``masked_text``.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` as zero-based code point offsets, and
    a ``score`` from 0 to 1. Spans are sorted by start, then by recognizer order. Different kinds
    may overlap. A match that fails validation is dropped entirely; its substrings are not retried.
    Null and empty texts have no spans and are left unchanged.
    """
    with_spans = docs.withColumn(
        "spans", personal_data_spans(F.col("text"), recognizers, threshold)
    )
    return with_spans.withColumn(
        "masked_text", mask_spans(F.col("text"), F.col("spans"))
    )


def personal_data_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> Column:
    """Return the ``spans`` of ``find_personal_data`` as a column expression."""
    spans_by_trigger: dict[str, list[Column]] = {}
    for rank, recognizer in enumerate(recognizers):
        spans_by_trigger.setdefault(recognizer.trigger, []).append(
            _scored_spans(text, recognizer, rank)
        )
    candidates = (
        F.when(text.rlike(trigger), F.concat(*spans)).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )
        for trigger, spans in spans_by_trigger.items()
    )
    accepted = F.filter(F.concat(*candidates), lambda span: span["score"] >= threshold)
    return F.transform(
        F.sort_array(accepted),
        lambda span: named_struct(
            **{name: span[name] for name in ("kind", "start", "end", "score")}
        ),
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace the sorted ``spans`` in ``text`` with tags such as ``[EMAIL]``.

    Overlapping spans are merged and take the first span's tag.
    """

    def apply_masks(inputs: Column) -> Column:
        characters = inputs["characters"]
        max_ends = inputs["covered"]

        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def render_segment(span: Column, i: Column) -> Column:
            tag = F.format_string("[%s]", F.upper(span["kind"]))
            prefix = slice_text(max_ends[i], span["start"])
            return F.when(span["start"] >= max_ends[i], F.concat(prefix, tag))

        suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, render_segment), ""), suffix)

    max_ends = prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)
    inputs = named_struct(
        characters=F.regexp_extract_all(text, F.lit("(?s)."), 0), covered=max_ends
    )
    return F.when(F.size(spans) > 0, bind(inputs, apply_masks)).otherwise(text)


def _scored_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return a span for each match of ``recognizer``, with a null score if validation fails.

    Spark returns the matches and the gaps between them, so offsets are cumulative sums of lengths.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            score = _score_in_context(recognizer, gaps[i], gaps[i + 1])
            return named_struct(
                start=end - F.length(matches[i]),
                rank=rank,
                end=end,
                kind=recognizer.kind,
                score=F.when(recognizer.is_valid(matches[i]), score),
            )

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(prefix_scan(segment_lengths), build_span)

    def build_spans_if_matched(matches: Column) -> Column:
        spans = bind(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )

    return bind(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_spans_if_matched
    )


def _score_in_context(recognizer: Recognizer, before: Column, after: Column) -> Column:
    """Adjust the recognizer's base score using the context words around a match.

    The context spans ``CONTEXT_CHARACTERS`` on each side, stopping at a match of the same kind.
    """
    context_size = F.lit(CONTEXT_CHARACTERS)
    context = F.concat_ws(
        " ", F.right(before, context_size), F.left(after, context_size)
    )

    def contains_any(words: Sequence[str]) -> Column:
        alternatives = "|".join(rf"\Q{word}\E" for word in words) or "(?!)"
        return context.rlike(
            rf"(?iu)(?<![\p{{L}}.@])(?:{alternatives})(?!\p{{L}})"
        ).cast("int")

    adjustment = _SUPPORT * contains_any(recognizer.context) - _DOUBT * contains_any(
        NEGATIVE_CONTEXT_WORDS
    )
    return F.round(
        F.least(F.greatest(recognizer.score + adjustment, F.lit(0.0)), F.lit(1.0)), 2
    )
