"""Primary key and not-null constraint checks for the raw table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.rows import explode_records, named_struct
from cohortflow.functions.text import lower_trimmed
from cohortflow.lifecycle import LIFECYCLE_EVENTS
from cohortflow.schemas import RAW_KEY, REQUIRED_COLUMNS


class ConstraintViolation(ValueError):
    """Raised when a load is rejected. ``violations`` counts the invalid rows by (rule, column)."""

    def __init__(
        self, rows_offered: int, violations: Mapping[tuple[str, str], int]
    ) -> None:
        self.rows_offered = rows_offered
        self.violations = dict(violations)
        summary = ", ".join(
            f"{rule}({column}): {n}" for (rule, column), n in violations.items()
        )
        super().__init__(f"refused a load of {rows_offered} rows that breaks {summary}")


def check_constraints(
    raw: DataFrame, key: str = RAW_KEY, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return one row per constraint with its violation count."""
    return _count_violations(raw, key, required).drop("rows_offered")


def require_constraints(
    raw: DataFrame,
    key: str = RAW_KEY,
    required: Sequence[str] = REQUIRED_COLUMNS,
    complete_rows: int | None = None,
) -> int:
    """Return the row count if all constraints hold, or raise ``ConstraintViolation``.

    If rows with a null key or required column have already been filtered out, pass the remaining
    row count as ``complete_rows``. ``raw`` is then scanned only once, to check for duplicate keys.
    """
    results = _count_violations(raw, key, required, complete_rows).collect()
    violations = {
        (row.rule, row.column_name): row.violations for row in results if row.violations
    }
    if violations:
        raise ConstraintViolation(results[0].rows_offered, violations)
    return results[0].rows_offered


def _count_violations(
    raw: DataFrame, key: str, required: Sequence[str], complete_rows: int | None = None
) -> DataFrame:
    columns = dict.fromkeys([key, *required])
    key_count = raw.agg(F.count_distinct(key).alias("distinct_keys"))
    if complete_rows is None:
        # Count nulls in a separate scan so that only the key column is shuffled.
        totals = raw.agg(
            F.count("*").alias("rows_offered"),
            *(F.count(name).alias(name) for name in columns),
        ).withColumn("distinct_keys", key_count.scalar())
    else:
        totals = key_count.withColumns(
            dict.fromkeys(["rows_offered", *columns], F.lit(complete_rows))
        )
    duplicate_count = F.col(key) - F.col("distinct_keys")
    rules = [
        named_struct(
            rule="not_null",
            column_name=name,
            violations=F.col("rows_offered") - F.col(name),
        )
        for name in required
    ]
    rules.append(
        named_struct(rule="unique", column_name=key, violations=duplicate_count)
    )
    return totals.select("rows_offered", explode_records(rules))


def is_complete(required: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Return a predicate that is true when every required column is non-null."""
    complete = F.lit(True)
    for name in required:
        complete &= F.col(name).isNotNull()
    return complete


def rejection_reason(allowed_events: Sequence[str] = LIFECYCLE_EVENTS) -> Column:
    """Return the first validation failure for a raw event, or null if it is valid."""
    return F.coalesce(
        *(F.when(F.col(name).isNull(), f"null_{name}") for name in REQUIRED_COLUMNS),
        F.when(
            ~lower_trimmed("event_name").isin(*allowed_events), "unknown_event_name"
        ),
    )
