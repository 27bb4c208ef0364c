"""Tests for per-site boilerplate line removal. All pages are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from html import unescape
from html.entities import name2codepoint

from pyspark.sql import functions as F

from cohortflow.llm import queries
from cohortflow.llm.line_dedup import remove_site_boilerplate, visible_text
from cohortflow.sources.datasets import create_small_df
from tests.llm.samples import (
    assert_columns_preserved,
    random_sentence,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, text string"


def reference_line_dedup(pages, max_ratio: float) -> dict[int, str]:
    hosts = {page_id: url.split("/")[2].lower() for page_id, url, _ in pages}
    page_counts = Counter(hosts.values())
    doc_freq = Counter(
        (hosts[i], line)
        for i, _, text in pages
        for line in {x.strip() for x in text.split("\n")}
    )

    def should_keep_line(host: str, line: str) -> bool:
        return (
            not line
            or doc_freq[host, line] < 3
            or doc_freq[host, line] / page_counts[host] <= max_ratio
        )

    return {
        i: "\n".join(
            line
            for line in text.split("\n")
            if should_keep_line(hosts[i], line.strip())
        )
        for i, _, text in pages
    }


def test_removes_lines_by_per_site_frequency(spark):
    rng = random.Random(1)
    common_lines = ["Home", " Home\r", "About us", "", "Sign in", "Seldom seen"]
    hosts = rng.choices(
        ["HOT.example", "hot.example", *"abcdefgh"], [40, 40, *range(1, 9)], k=400
    )
    pages = []
    for i, host in enumerate(hosts):
        lines = [
            *rng.choices(common_lines, [9, 3, 4, 2, 2, 1], k=4),
            random_sentence(rng, 8),
            random_sentence(rng, 8),
        ]
        pages.append((i, f"https://{host}/{i}", "\n".join(rng.sample(lines, 6))))
    rows = remove_site_boilerplate(
        create_small_df(spark, pages, PAGES_SCHEMA), max_ratio=0.3
    ).collect()
    assert {row.page_id: row.text for row in rows} == reference_line_dedup(pages, 0.3)
    assert all(row.n_lines - row.n_dropped == row.text.count("\n") + 1 for row in rows)


def test_keeps_line_exactly_at_max_ratio(spark, configure):
    configure("spark.cohortflow.maxBroadcastBytes", 0)
    pages = [
        (i, "http://a/", "at\n" * (i < 3) + "above\n" * (i < 4) + str(i))
        for i in range(10)
    ]
    cleaned_df = remove_site_boilerplate(
        create_small_df(spark, pages, PAGES_SCHEMA), max_ratio=0.3
    )
    first_four = [row.text for row in cleaned_df.orderBy("page_id").take(4)]
    assert first_four == ["at\n0", "at\n1", "at\n2", "3"]


def test_extracts_visible_text(spark):
    expected = {
        "<p>One <b>bold</b> line<BR/>Two</p>\n\n <li> Three ": "One bold line\nTwo\nThree",
        '<script>a = "</p>"</script><style>p {}</style><!-- <p>x -->Shown': "Shown",
        "1 < 2 &amp;&amp; &amp;lt; &copy;": "1 < 2 && &lt; ©",
        "Before<script>never closed": "Before",
        "<a " * 50_000: ("<a " * 50_000).strip(),
        "": "",
        None: None,
    }
    pages = create_small_df(spark, [(html,) for html in expected], "html string")
    assert dict(pages.select("html", visible_text(F.col("html"))).collect()) == expected


def test_character_reference_decoding_matches_html_unescape(spark):
    codepoints = [
        0,
        38,
        39,
        *range(128, 256),
        0x2019,
        0xD800,
        0xDFFF,
        0x1F600,
        0x110000,
        9_999_999,
    ]
    references = [f"&{name};" for name in (*name2codepoint, "apos")]
    references += [
        f"&#{codepoint};&#x{codepoint:x};&#X{codepoint:X};" for codepoint in codepoints
    ]
    references += [
        "&unknown;",
        "&#;",
        "&#x;",
        "&;",
        "&&amp;&",
        "&#38;lt;",
        "&eacute;" * 50_000,
    ]
    texts = [f"{reference} end" for reference in references]
    pages = create_small_df(spark, [(text,) for text in texts], "html string")
    decoded = dict(pages.select("html", visible_text(F.col("html"))).collect())
    assert decoded == {
        text: unescape(text).replace("\xa0", " ").strip(" ") for text in texts
    }


def test_query_on_realistic_pages(spark, large_data):
    pages = queries.read_table(spark, large_data, "pages")
    texts = pages.select("page_id", "url", visible_text(F.col("html"))).collect()
    rows = queries.pages_without_boilerplate(spark, large_data).collect()
    assert {row.page_id: row.text for row in rows} == reference_line_dedup(texts, 0.1)
    assert 0 < sum(row.n_dropped for row in rows) < sum(row.n_lines for row in rows) / 2


def test_handles_edge_cases(spark):
    long_text = "\n".join(f"line {i}" for i in range(30_000))
    pages = [(1, "http://a/", long_text)] * 3 + [
        (None, "http://a/", None),
        (2, "http://a/", ""),
    ]
    pages += [(3, None, "same"), (4, "", "same"), (5, "no scheme", "same")]
    df = with_clashing_columns(
        create_small_df(spark, pages, PAGES_SCHEMA), ["host", "boilerplate"]
    )
    cleaned_df = remove_site_boilerplate(df)
    assert_columns_preserved(cleaned_df)
    assert Counter(
        cleaned_df.select("text", "host", "n_lines", "n_dropped").collect()
    ) == {
        ("", "a", 30_000, 30_000): 3,
        (None, "a", 0, 0): 1,
        ("", "a", 0, 0): 1,
        ("same", "", 1, 0): 3,
    }
    assert (
        remove_site_boilerplate(create_small_df(spark, [], PAGES_SCHEMA)).collect()
        == []
    )
