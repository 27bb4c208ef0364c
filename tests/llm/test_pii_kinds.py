"""Tests for PII types not covered by the core recognizers. All numbers are synthetic."""

from __future__ import annotations

from cohortflow.llm.pii import find_personal_data
from cohortflow.sources.datasets import create_small_df


def mask_texts(spark, texts) -> dict[str, str]:
    docs_df = create_small_df(spark, [(text,) for text in texts], "text string")
    return dict(find_personal_data(docs_df).select("text", "masked_text").collect())


def test_masks_validated_pii(spark):
    expected = {
        "Visa 4111 1111 1111 1111 12/27 123, thanks": "Visa [CARD_DETAILS], thanks",
        "card 4111111111111111 0927": "card [CARD_DETAILS]",
        "Amex 3782-822463-10005 12/2027": "Amex [CARD_DETAILS]",
        "IP:2001:db8::8a2e:7334: refused": "IP:[IPV6]: refused",
        "(2001:0DB8:0:0:1:0:0:1)": "([IPV6])",
        "DNI 12345678Z y NIE X-1234567-L": "DNI [DNI] y NIE [DNI]",
        "Téléphone : 01 99 00 12 34.": "Téléphone : [LOCAL_PHONE].",
        "Telefon 030/23125000": "Telefon [LOCAL_PHONE]",
    }
    assert mask_texts(spark, expected) == expected


def test_does_not_mask_pii_lookalikes(spark):
    texts = [
        "Visa 4111 1111 1111 1112 12/27",
        "Totals 4111 1111 1111 1111 1200",
        "At 12:30:45 from 00:00:5e:00:53:af in std::vec::add",
        "Key 2f:00:5e:10:00:53:af:01 and 2001::db8::1",
        "DNI 12345678A",
        "Part 12345678Z",
        "Call on 01.02.2024 10:30",
        "2001:" * 100_000 + "2001x",
        "4112 " * 100_000,
    ]
    assert [
        text[:60] for text, masked in mask_texts(spark, texts).items() if text != masked
    ] == []
