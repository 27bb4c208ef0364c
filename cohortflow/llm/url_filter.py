"""URL filtering by host and path allow/block rules, without joining pages to the rule table.

Each URL is expanded into a few candidate rule keys. The keys from the whole corpus form the
universe of a Bloom filter cascade, which gives an exact membership test against the rule list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.rows import explode_records, named_struct
from cohortflow.llm.bloom_cascade import BloomCascade, estimate_cascade_bytes
from cohortflow.llm.expressions import ascii_lower, url_host, url_path
from cohortflow.llm.rows import TEXT_WRITE_OPTIONS, pack_rows, unpack_rows
from cohortflow.sources.scratch import materialize_to_parquet

VERDICTS = ("allow", "block")

# Maximum size of a cascade sent to tasks. Larger rule lists take multiple passes.
MAX_CASCADE_BYTES = 16 * 2**20


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build the rule table for ``classify_urls`` from a few (verdict, host, path) tuples."""
    records = [
        named_struct(verdict=verdict, host=host, path=path)
        for verdict, host, path in rules
    ]
    return spark.range(1, numPartitions=1).select(explode_records(records))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_cascade_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule`` and its ``verdict``.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``, and any number of rows. A rule
    matches its host and all subdomains if its path is a prefix of the URL's; a null path is treated
    as empty. The longest rule takes precedence, with ties broken by the longer host and then in
    favour of ``block``. Rules with no host or an unknown verdict are ignored. If no rule matches,
    ``rule`` is null and the verdict is ``default``. The same applies to null URLs and URLs without
    ``://``, whose host and path are empty.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    rules = rules.select(
        "verdict",
        ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    ).filter(F.col("verdict").isin(*VERDICTS) & (F.col("host") != ""))
    parsed = pack_rows(pages, host=url_host(F.col("url")), path=url_path(F.col("url")))
    candidates = _candidate_keys(rules)
    universe = _build_key_universe(
        parsed.select(F.explode(candidates).alias("key")), rules
    )

    counts = universe.agg(F.count_if("listed"), F.count_if(~F.col("listed"))).first()
    n_passes = estimate_cascade_bytes(*counts) // max_cascade_bytes + 1
    keyed = parsed.withColumn("keys", candidates)
    for pass_index in range(n_passes):
        keyed = (
            materialize_to_parquet(keyed, "urls", TEXT_WRITE_OPTIONS)
            if pass_index
            else keyed
        )
        keyed = _drop_unlisted_keys(keyed, universe, pass_index, n_passes)

    best_match = F.col("best")
    classified = keyed.withColumn("best", F.array_max("keys")).withColumns(
        {
            "rule": F.concat(best_match["host"], best_match["path"]),
            "verdict": F.coalesce(best_match["verdict"], F.lit(default)),
        }
    )
    return unpack_rows(classified, "host", "path", "rule", "verdict")


def _rule_key(verdict: Column, host: Column, path: Column) -> Column:
    """Encode a rule as a struct that sorts by precedence."""
    return named_struct(
        length=F.length(host) + F.length(path),
        host_length=F.length(host),
        verdict=verdict,
        host=host,
        path=path,
    )


def _candidate_keys(rules: DataFrame) -> Column:
    """Build the candidate keys for the ``host`` and ``path`` columns, one per rule shape.

    A shape is a (verdict, host label count, path length) combination, so the number of keys is
    bounded by the length of the longest rule, regardless of the number of rules.
    """
    shape = named_struct(
        verdict=F.col("verdict"),
        labels=F.size(F.split("host", r"\.")),
        length=F.length("path"),
    )
    shapes_json = rules.agg(F.to_json(F.sort_array(F.collect_set(shape)))).first()[0]
    shapes = F.from_json(
        F.lit(shapes_json), "array<struct<verdict: string, labels: int, length: int>>"
    )

    def build_key(shape: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape["labels"]
        )
        return _rule_key(shape["verdict"], domain, F.left("path", shape["length"]))

    return F.transform(
        F.filter(shapes, lambda s: s["length"] <= F.length("path")), build_key
    )


def _build_key_universe(page_keys: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct page or rule ``key``, flagged as ``listed`` if a rule defines it."""
    rule_keys = rules.select(
        _rule_key(F.col("verdict"), F.col("host"), F.col("path")).alias("key")
    )
    keys = page_keys.withColumn("listed", F.lit(False)).union(
        rule_keys.withColumn("listed", F.lit(True))
    )
    fields = keys.select("key.*").columns
    distinct = (
        keys.select("key.*", "listed")
        .groupBy(*fields)
        .agg(F.max("listed").alias("listed"))
    )
    return materialize_to_parquet(
        distinct.select(F.struct(*fields).alias("key"), "listed"), "url-keys"
    )


def _drop_unlisted_keys(
    pages: DataFrame, universe: DataFrame, pass_index: int, n_passes: int
) -> DataFrame:
    """Remove the unlisted entries of ``keys`` that hash to ``pass_index``."""

    def is_in_pass(key: Column) -> Column:
        return F.pmod(F.hash(key), n_passes) == pass_index

    cascade = BloomCascade.of(universe.filter(is_in_pass(F.col("key"))))
    return pages.withColumn(
        "keys", F.filter("keys", lambda key: ~is_in_pass(key) | cascade.contains(key))
    )
