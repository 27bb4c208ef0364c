"""Test helper for inspecting the file scans in a query plan."""

from __future__ import annotations

from pyspark.sql import DataFrame


def scanned_folders(df: DataFrame) -> list[str]:
    """Return the first root path of each file scan in the plan of ``df``, including subqueries."""
    plan = df._jdf.queryExecution().optimizedPlan()
    subqueries, paths = plan.subqueriesAll(), []
    for subplan in (plan, *map(subqueries.apply, range(subqueries.size()))):
        leaves = subplan.collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName() == "LogicalRelation":
                paths.append(
                    leaf.relation().location().rootPaths().head().toUri().getPath()
                )
    return paths
