"""Upserts and change detection for new, redelivered and corrected events."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.events import event_date
from cohortflow.operators.constraints import is_complete
from cohortflow.operators.skew import (
    broadcast_if_small,
    is_broadcastable,
    find_existing_keys,
)
from cohortflow.schemas import DELIVERY_ORDER, RAW_COLUMNS, RAW_KEY
from cohortflow.sources.scratch import checkpoint, materialize_to_parquet

# Maximum number of ranges covering the incoming ids, used for Parquet predicate pushdown.
_ID_RANGES = 32


@dataclass(frozen=True)
class EventChanges:
    """A materialised change set of cleaned events: stored rows ``removed`` and rows ``added``."""

    removed: DataFrame
    added: DataFrame

    def days(self) -> list[date]:
        """Return the sorted event dates that have a net change."""
        before, after = (
            df.withColumn("day", event_date()) for df in (self.removed, self.added)
        )
        changed = computed_changes(before, after, [RAW_KEY, "day"])
        return sorted(row.day for row in changed.select("day").distinct().collect())

    def remaining(self, events: DataFrame) -> DataFrame:
        """Return the stored ``events``, excluding the removed ones."""
        return events.join(
            broadcast_if_small(self.removed.select(RAW_KEY)), RAW_KEY, "left_anti"
        )


@dataclass(frozen=True)
class SummaryTable:
    """A summary built from events by ``compute``, with min/max ``extremes`` per ``key``."""

    compute: Callable[[DataFrame], DataFrame]
    key: Sequence[str]
    extremes: Mapping[str, Callable[[str], Column]]


def latest_deliveries(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed to the latest complete delivery per event id, in the raw schema."""
    value_cols = [name for name in RAW_COLUMNS if name != RAW_KEY]
    return (
        feed.filter(is_complete())
        .groupBy(RAW_KEY)
        .agg(F.max_by(F.struct(*value_cols), F.struct(*DELIVERY_ORDER)).alias("event"))
        .select(RAW_KEY, "event.*")
    )


def merge_events(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``raw`` by event id."""
    return raw.join(updates.select(RAW_KEY), RAW_KEY, "left_anti").unionByName(updates)


def rows_with_ids(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the stored events whose ids appear in ``incoming``, which is already materialised.

    Ids are assigned on arrival and most redeliveries are recent, so a few narrow id range filters
    let Parquet statistics skip most of the table before the join, even if some ids are very old.
    If the ids are too large to broadcast, they are first filtered to those already stored, which
    shuffles only the id column.
    """
    ids = incoming.select(RAW_KEY)
    key = F.col(RAW_KEY)
    min_id, max_id = ids.agg(F.min(key), F.max(key)).first()
    bucket = F.width_bucket(key, F.lit(min_id), F.lit(max_id), _ID_RANGES)
    ranges = ids.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    in_range = reduce(
        operator.or_, (key.between(*bounds) for _, *bounds in ranges), F.lit(False)
    )
    candidates = stored.filter(in_range)
    if is_broadcastable(ids):
        return candidates.join(F.broadcast(ids), RAW_KEY, "left_semi")
    existing_ids = materialize_to_parquet(
        find_existing_keys(candidates, ids, [RAW_KEY]), "resent-ids"
    )
    return candidates.join(broadcast_if_small(existing_ids), RAW_KEY, "left_semi")


def changed_rows(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Find rows ``inserted``, ``updated`` or ``deleted`` between two snapshots of a keyed table.

    Returns the key, ``change_type`` and the new values, which are null for a deleted row.
    """
    old, new = F.col("old"), F.col("new")
    change = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    value_cols = (new[name].alias(name) for name in after.columns if name not in key)
    return (
        before.select(*key, F.struct(*after.columns).alias("old"))
        .join(
            after.select(*key, F.struct(*after.columns).alias("new")), list(key), "full"
        )
        .filter(~old.eqNullSafe(new))
        .select(*key, change.alias("change_type"), *value_cols)
    )


def computed_changes(
    before: DataFrame, after: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return ``changed_rows`` for two materialised snapshots, which are cheap to rescan.

    If the keys of ``before`` are small enough to broadcast, rows with new keys are not shuffled.
    """
    old_keys = before.select(*key)
    if not is_broadcastable(old_keys):
        return changed_rows(before, after, key)
    matched, unmatched = (
        after.join(F.broadcast(old_keys), list(key), how) for how in ("semi", "anti")
    )
    inserted = unmatched.withColumn("change_type", F.lit("inserted"))
    return changed_rows(before, matched, key).unionByName(inserted)


def summary_changes(
    summary: SummaryTable, stored: DataFrame, events: DataFrame, changes: EventChanges
) -> DataFrame:
    """Return the ``changed_rows`` that incrementally update the ``stored`` summary of ``events``.

    Added events are merged into the stored min/max aggregates. A row is stale only if a removed
    event supplied one of those values, and only users with stale rows are reaggregated. If there
    are too many such users to broadcast, all users are reaggregated, which shuffles less data than
    joining against the event log.
    """
    key = list(summary.key)
    added = summary.compute(changes.added).withColumn("is_added", F.lit(True))
    removed = summary.compute(changes.removed).withColumn("is_added", F.lit(False))
    delta = checkpoint(added.unionByName(removed))
    additions, removals = (
        delta.filter(cond).drop("is_added") for cond in ("is_added", "NOT is_added")
    )
    old = checkpoint(
        stored.join(broadcast_if_small(delta.select(*key)), key, "left_semi")
    )

    matches_removed = [
        F.col(f"old.{name}") == F.col(f"gone.{name}") for name in summary.extremes
    ]
    is_stale = reduce(operator.or_, matches_removed) if matches_removed else F.lit(True)
    stale_keys = checkpoint(
        old.alias("old").join(removals.alias("gone"), key).filter(is_stale)[key]
    )
    partials = [old.join(stale_keys, key, "left_anti"), additions]
    if not stale_keys.isEmpty():
        users = stale_keys.select("user_id")
        user_events = (
            events.join(F.broadcast(users), "user_id", "semi")
            if is_broadcastable(users)
            else events
        )
        partials.append(
            summary.compute(changes.remaining(user_events)).join(
                stale_keys, key, "left_semi"
            )
        )

    aggs = (agg_func(name).alias(name) for name, agg_func in summary.extremes.items())
    combined = reduce(DataFrame.unionByName, partials)
    new = combined.groupBy(*key).agg(*aggs) if summary.extremes else combined.distinct()
    return changed_rows(old, new, key)
