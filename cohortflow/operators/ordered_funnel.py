"""Funnels whose steps must occur in order and within a conversion window.

Each event name is encoded as one character, so a user's event sequence becomes a string. A funnel's
encoded steps (a ``word``) are matched as a subsequence of that string with a regular expression.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.events import EVENT_ORDER, is_event
from cohortflow.functions.numbers import percent, integer_divide
from cohortflow.functions.text import lookup, lower_trimmed
from cohortflow.functions.times import MICROS_PER_DAY, add_micros
from cohortflow.lifecycle import CONVERSION_DAYS
from cohortflow.operators.skew import sample_limit
from cohortflow.operators.timeline import with_slice
from cohortflow.sources.datasets import create_small_df

# Maximum number of events, and of compacted slices, collected into one array.
CHUNK_EVENTS = 10_000
CHUNK_SLICES = 1_000


def ordered_funnels(
    events: DataFrame, definitions: DataFrame, within_days: int = CONVERSION_DAYS
) -> DataFrame:
    """Count users who reach each step of each funnel, in order and within ``within_days`` of entry.

    ``definitions`` is a config table with one row per ``funnel_name`` and ``step_index``; any
    ``event_name`` can be a step and may repeat. A user enters a funnel once, at their earliest
    event for its first step. Each later step uses the first matching event after the previous step.
    All funnels share one shuffle of the events.
    """
    step_configs = definitions.select(
        "funnel_name", "step_index", lower_trimmed("event_name")
    ).collect()
    event_codes: dict[str, str] = {}
    encoded_funnels: dict[str, str] = defaultdict(str)
    rows = []
    for funnel, index, name in sorted(step_configs):
        encoded_funnels[funnel] += event_codes.setdefault(
            name, chr(ord("A") + len(event_codes))
        )
        rows.append((funnel, index, name, encoded_funnels[funnel]))
    steps = create_small_df(
        events.sparkSession,
        rows,
        "funnel_name string, step_index int, event_name string, steps_so_far string",
    )

    users = F.lit(0).cast("bigint")
    if rows:
        encoded_events = events.filter(is_event(*event_codes)).select(
            "user_id", *EVENT_ORDER, lookup("event_name", event_codes).alias("letter")
        )
        counts = (
            F.struct(F.lit(prefix), F.count_if(_completes_funnel(prefix, within_days)))
            for prefix in sorted({row[-1] for row in rows})
        )
        journeys = _compact_journeys(encoded_events, encoded_funnels.values())
        users = journeys.agg(F.map_from_entries(F.array(*counts))).scalar()[
            F.col("steps_so_far")
        ]

    entry_count = F.first("users").over(
        Window.partitionBy("funnel_name").orderBy("step_index")
    )
    return (
        steps.withColumn("users", users)
        .withColumn("pct_of_entered", percent("users", entry_count))
        .drop("steps_so_far")
    )


def _compact_journeys(events: DataFrame, words: Collection[str]) -> DataFrame:
    """Build a compact ``journey`` per user with the same funnel matches as their full history.

    Within a chunk of consecutive events, only those that a funnel would match when resuming from
    any of its steps are needed. Their number is bounded by the funnel definitions, not the chunk
    size. Chunks are therefore compacted, merged and compacted again, so no array ever holds a
    high-volume user's full history.
    """
    substrings = sorted(
        {w[i : j + 1] for w in words for i in range(len(w)) for j in range(i, len(w))}
    )
    positions = F.array_remove(
        F.array_distinct(F.array(*map(_match_end_position, substrings))), 0
    )
    compacted = F.when(
        F.size("journey") > len(substrings),
        F.transform(positions, lambda position: F.element_at("journey", position)),
    ).otherwise(F.col("journey"))

    def build_journeys(
        df: DataFrame, events_agg: Column, *keys: Column | str
    ) -> DataFrame:
        aggregated = df.groupBy("user_id", *keys).agg(
            F.sort_array(events_agg).alias("journey")
        )
        return aggregated.withColumn("text", F.array_join("journey.letter", ""))

    rank = F.row_number().over(
        Window.partitionBy("user_id", "slice").orderBy(*EVENT_ORDER)
    )
    chunked = with_slice(events).withColumn(
        "chunk", integer_divide(rank - 1, CHUNK_EVENTS)
    )
    partials = build_journeys(
        chunked, F.collect_list(F.struct(*EVENT_ORDER, "letter")), "slice", "chunk"
    )

    merged = F.flatten(F.collect_list(compacted))
    partials = build_journeys(partials, merged, "slice")
    if sample_limit(events.sparkSession) > CHUNK_SLICES:
        partials = build_journeys(
            partials, merged, integer_divide(F.col("slice"), CHUNK_SLICES)
        )
    return build_journeys(partials, merged)


def _match_end_position(word: str) -> Column:
    """Return the 1-based end of the earliest subsequence match of ``word`` in ``text``, or 0."""
    hex_escapes = (rf"\x{{{ord(char):x}}}" for char in word)
    pattern = "".join(f"[^{escape}]*+{escape}" for escape in hex_escapes)
    return F.length(F.regexp_extract("text", rf"\A{pattern}", 0))


def _completes_funnel(word: str, within_days: int) -> Column:
    """Check whether ``journey`` completes all steps of ``word`` within ``within_days`` of entry."""
    first, last = (
        F.get("journey", _match_end_position(steps) - 1) for steps in (word[0], word)
    )
    return last["event_ts_utc"] <= add_micros(
        first["event_ts_utc"], within_days * MICROS_PER_DAY
    )
