"""Site boilerplate removal: drop lines that appear on a large fraction of a host's pages.

Frequency is measured per host, so a small site's menu is removed even though it is rare in the
corpus, while a sentence that many sites quote once each is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.character_references import decode_references
from cohortflow.llm.expressions import WHITESPACE, bind, sorted_contains, url_host
from cohortflow.llm.rows import pack_rows, materialize_with_ids, unpack_rows
from cohortflow.operators.skew import lookup_join
from cohortflow.sources.scratch import materialize_to_parquet

# The HTML elements that start a new line.
_BLOCK_ELEMENTS = """
    address article aside blockquote body br dd div dl dt figcaption figure footer form h1 h2 h3 h4
    h5 h6 head header hr li main nav ol option p pre section table td th title tr ul
""".split()

_INVISIBLE = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z))"
_BLOCK_TAG = rf"(?i)</?(?:{'|'.join(_BLOCK_ELEMENTS)})(?=[\s/>])[^<>]*+>"
_OTHER_TAG = r"<[A-Za-z/!?][^<>]*+>"


def visible_text(html: Column) -> Column:
    """Extract the visible text from HTML, with a trimmed line per block and no blank lines.

    Scripts, styles and comments are removed; an unclosed one extends to the end of the page.
    Character references are decoded, so a line compares equal however it was escaped.
    """
    text = F.regexp_replace(html, _INVISIBLE, "")
    text = F.regexp_replace(F.regexp_replace(text, _BLOCK_TAG, "\n"), _OTHER_TAG, "")
    lines = F.transform(
        F.split(text, "\n"), lambda line: _trimmed(decode_references(line))
    )
    return F.array_join(F.array_remove(lines, ""), "\n")


def remove_site_boilerplate(
    pages: DataFrame, max_ratio: float = 0.1, min_pages: int = 3
) -> DataFrame:
    """Drop lines from ``text`` that appear on more than ``max_ratio`` of their host's pages.

    Adds ``host`` (from ``url``), ``n_lines`` and ``n_dropped``. Lines are split on line feeds and
    compared after trimming. A line is counted once per page, and every occurrence of a boilerplate
    line is removed. Boilerplate must also appear on at least ``min_pages`` pages, since every line
    on a tiny site has a high ratio. All other lines, including blank ones, are preserved in order.

    Every row counts as a page, including duplicates and rows without text. Null text stays null;
    null and empty text both have zero lines. Pages without a host keep all their lines.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1")
    packed_pages = materialize_with_ids(
        pack_rows(pages, host=url_host(F.col("url"))), "id"
    )
    text = F.col("row.text")
    lines = F.when(text != "", F.split(text, "\n")).otherwise(F.array())

    def is_content(line: Column) -> Column:
        return ~bind(
            _line_key(line), lambda key: sorted_contains(F.col("boilerplate"), key)
        )

    host_boilerplate = _boilerplate_by_host(
        packed_pages.filter(F.col("host") != ""), lines, max_ratio, min_pages
    )
    cleaned = (
        lookup_join(packed_pages, host_boilerplate, ["host"], ["id"], "left")
        .withColumn("lines", lines)
        .withColumn("content", F.filter("lines", is_content))
        .withColumns(
            {
                "text": F.when(text.isNotNull(), F.array_join("content", "\n")),
                "n_lines": F.size("lines").cast("bigint"),
                "n_dropped": (F.size("lines") - F.size("content")).cast("bigint"),
            }
        )
    )
    return unpack_rows(cleaned, "text", "host", "n_lines", "n_dropped")


def _boilerplate_by_host(
    pages: DataFrame, lines: Column, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return each host's ``boilerplate`` as a sorted array of line hashes.

    The array does not grow with the site: its length is less than the average number of lines per
    page divided by ``max_ratio``.
    """
    page_counts = materialize_to_parquet(
        pages.groupBy("host").agg(F.count("*").alias("host_pages")), "hosts"
    )
    line_keys = F.array_remove(
        F.array_distinct(F.transform(lines, _line_key)), _line_key(F.lit(""))
    )
    repeated_lines = (
        pages.select("host", F.explode(line_keys).alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("line_pages"))
        .filter(F.col("line_pages") >= min_pages)
    )
    return materialize_to_parquet(
        lookup_join(repeated_lines, page_counts, ["host"], ["line"])
        .filter(F.col("line_pages") / F.col("host_pages") > max_ratio)
        .groupBy("host")
        .agg(F.sort_array(F.collect_list("line")).alias("boilerplate")),
        "boilerplate",
    )


def _line_key(line: Column) -> Column:
    return F.xxhash64(_trimmed(line))


def _trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITESPACE))
