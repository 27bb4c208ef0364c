"""Tests for the Bloom filter cascade and URL rule matching. All URLs are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from cohortflow.llm.bloom_cascade import BloomCascade, estimate_cascade_bytes
from cohortflow.llm.queries import URL_RULES, url_verdicts
from cohortflow.llm.url_filter import (
    MAX_CASCADE_BYTES,
    VERDICTS,
    classify_urls,
    create_rule_table,
)
from cohortflow.plans.catalog import sql_definition
from cohortflow.sources.datasets import create_small_df
from tests.compare import assert_matches_sql
from tests.llm.samples import assert_columns_preserved, with_clashing_columns

RULES_SCHEMA = "verdict string, host string, path string"


def pages(spark, urls):
    return create_small_df(spark, [(url,) for url in urls], "url string")


def reference_verdict(url: str, rules) -> tuple[str | None, str]:
    host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
    matches = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (max(matches)[3], max(matches)[2]) if matches else (None, "allow")


def test_cascade_is_exact_for_known_keys_and_within_size_estimate(spark):
    keys_df = spark.range(200_000).select(
        F.col("id").alias("key"), F.expr("id % 5 = 0 AS listed")
    )
    cascade = BloomCascade.of(keys_df)
    assert len(cascade.levels) >= 3
    assert sum(len(level.bits) for level in cascade.levels) <= estimate_cascade_bytes(
        40_000, 160_000
    )
    assert (
        keys_df.filter(cascade.contains(F.col("key")) != F.col("listed")).count() == 0
    )


@pytest.mark.parametrize("max_bytes", [MAX_CASCADE_BYTES, 800])
def test_classification_with_many_rules_matches_reference(spark, max_bytes):
    rng = random.Random(1)

    def random_host(n_labels: int) -> str:
        return ".".join(rng.choices(["a", "b", "ab", "c", "org"], k=n_labels))

    def random_path(length: int) -> str:
        return ("/" + "".join(rng.choices("xyé/", k=length)))[:length]

    rules = [
        (
            rng.choice(VERDICTS),
            random_host(rng.choice([2, 3, 3])),
            random_path(rng.choice([0, 3, 4, 4])),
        )
        for _ in range(1000)
    ]
    urls = [
        f"http://{random_host(rng.randrange(1, 6))}{random_path(rng.randrange(8))}?q"
        for _ in range(3000)
    ]
    classified_df = classify_urls(
        pages(spark, urls),
        create_small_df(spark, rules, RULES_SCHEMA),
        "allow",
        max_bytes,
    )
    rows = classified_df.collect()
    assert len(rows) == 3000
    assert all(
        (row.rule, row.verdict) == reference_verdict(row.url, rules) for row in rows
    )


def test_query_matches_sql_definition(spark, medium_data):
    assert_matches_sql(
        url_verdicts(spark, medium_data), sql_definition(url_verdicts), medium_data
    )


def test_handles_edge_case_urls(spark):
    expected = {
        "http://WWW.Example.ORG/es/1#top": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/21": ("example.org", "/en/21", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://example.org?/es/": ("example.org", "", None, "allow"),
        "https://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "x://É.com/de/\n://y.org/": ("É.com", "/de/\n://y.org/", "com/de/", "block"),
        "http://a.com/DE/": ("a.com", "/DE/", None, "allow"),
        f"http://{'a.' * 50_000}com/fr/": (
            "a." * 50_000 + "com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    duplicated_df = with_clashing_columns(
        pages(spark, [*expected] * 2), ["host", "keys", "best", "Rule"]
    )
    classified_df = classify_urls(duplicated_df, create_rule_table(spark, URL_RULES))
    assert_columns_preserved(classified_df)
    rows = classified_df.select("url", "host", "path", "rule", "verdict").collect()
    assert (
        len(rows) == 2 * len(expected) and {row[0]: row[1:] for row in rows} == expected
    )


def test_handles_empty_input_and_invalid_rules(spark):
    assert (
        classify_urls(pages(spark, []), create_rule_table(spark, URL_RULES)).collect()
        == []
    )
    invalid_rules_df = create_small_df(
        spark, [("allow", None, "/"), (None, "org", "/")], RULES_SCHEMA
    )
    row = classify_urls(
        pages(spark, ["http://a.org/"]), invalid_rules_df, default="block"
    ).first()
    assert (row.rule, row.verdict) == (None, "block")
