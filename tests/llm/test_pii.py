"""Tests for PII span detection and masking. All addresses, numbers and accounts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from cohortflow.llm import queries
from cohortflow.llm.pii import CORE_RECOGNIZERS, find_personal_data
from tests.llm.samples import assert_columns_preserved, documents, table


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_luhn_valid(digits: list[int]) -> bool:
    return (
        sum(sum(divmod(n * (1 + i % 2), 10)) for i, n in enumerate(digits[::-1])) % 10
        == 0
    )


# Simplified patterns for the core PII types, without the guards against slow regex matching.
REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 12 <= len(extract_digits(m)) <= 19
        and is_luhn_valid(extract_digits(m)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(extract_digits(m)) <= 15),
}


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def mask_texts(spark, texts) -> dict[str, str]:
    return dict(
        find_personal_data(documents(spark, texts))
        .select("text", "masked_text")
        .collect()
    )


def test_core_spans_match_reference_detectors(spark):
    rng = random.Random(1)
    fragments = [
        *"@@..-- _+(a😀\n",
        "0",
        "25",
        "256",
        "a@b.c",
        "1.2.3",
        "+1 (555) 010-0199",
    ]
    fragments += ["4111111111111111", "4111 1111 1111 1111", "0" * 20, " test "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    rows = find_personal_data(documents(spark, texts), CORE_RECOGNIZERS).collect()
    assert all(
        [span[:3] for span in row.spans] == reference_spans(row.text) for row in rows
    )
    assert {span.kind for row in rows for span in row.spans} == set(REFERENCE_DETECTORS)


def test_masking_depends_on_checksums_and_context(spark):
    expected = {
        "😀 card 4111-1111-1111-1111.": "😀 card [CARD].",
        "card 4111-1111-1111-1112.": "card 4111-1111-1111-1112.",
        "Pay GB82 WEST 1234 5698 7654 32 NOW": "Pay [IBAN] NOW",
        "Pay BE68 5390 0754 7034 ASAP": "Pay [IBAN] ASAP",
        "Pay DE89370400440532013000": "Pay [IBAN]",
        "Pay DE88370400440532013000": "Pay DE88370400440532013000",
        "Her SSN is 123-45-6789": "Her SSN is [SSN]",
        "Part 123-45-6789": "Part 123-45-6789",
        "Her SSN is 000-45-6789": "Her SSN is 000-45-6789",
        "Call (212) 555-0100 today": "Call [LOCAL_PHONE] today",
        "Lot 212-555-0100": "Lot 212-555-0100",
        "Call about order 212-555-0100": "Call about order 212-555-0100",
        "NIR : 1 85 05 78 006 084 91": "NIR : [NIR]",
        "a@10.0.0.1.example.org or b@example.org": "[EMAIL] or [EMAIL]",
    }
    assert mask_texts(spark, expected) == expected


def test_context_adjusts_confidence_score(spark):
    texts = [
        "server 10.0.0.1",
        "10.0.0.1",
        "version 10.0.0.1",
        f"server{' ' * 50}10.0.0.1",
    ]
    rows = find_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.spans[0].score for row in rows] == [1.0, 0.75, 0.5, 0.75]


def test_handles_long_repetitive_inputs_and_many_matches(spark):
    repetitive_texts = [
        "7" * 200_000,
        "a" * 500_000 + " @",
        "1 " * 100_000,
        "+1" + "(" * 200_000,
    ]
    texts = [*repetitive_texts, "a@b" + ".c" * 100_000, "mail a@b.cd " * 10_000]
    masked = mask_texts(spark, texts)
    assert [masked[text] for text in texts] == [
        *repetitive_texts,
        "[EMAIL]",
        "mail [EMAIL] " * 10_000,
    ]


def test_query_on_realistic_documents(spark, medium_data):
    texts = {row["doc_id"]: row["text"] for row in table(medium_data, "documents")}
    rows = queries.personal_data(spark, medium_data).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        )
        assert (row.spans, row.base_sha256) == (
            serialized,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )


def test_handles_edge_case_rows(odd_docs, no_docs):
    pii_df = find_personal_data(odd_docs.withColumn("spans", F.lit("x")))
    assert_columns_preserved(pii_df)
    rows = pii_df.collect()
    assert len(rows) == odd_docs.count()
    assert all(row.spans == [] and row.masked_text == row.text for row in rows)
    assert find_personal_data(no_docs).collect() == []
