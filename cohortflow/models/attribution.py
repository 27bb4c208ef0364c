"""Markov chain attribution of subscriptions to the events in user journeys."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.events import is_event
from cohortflow.operators.timeline import with_next, with_running_count
from cohortflow.sources.datasets import create_small_df

START, EXIT = "start", "exit"

TransitionCounts = Mapping[tuple[str, str], int]


def subscribe_attribution(events: DataFrame, goal: str = "subscribe") -> DataFrame:
    """Compute the probability of ``goal`` from each state, and from the start without that state.

    A journey runs from ``start`` to the user's first ``goal``, or otherwise to ``exit``. Spark
    counts the transitions; the chain has one state per event name and is solved on the driver.
    """
    transitions = count_transitions(events, goal)
    visits = _count_state_visits(transitions)
    probs = _absorption_probabilities(goal, transitions)
    rows = []
    for state, count in sorted(visits.items()):
        prob_without = _absorption_probabilities(goal, transitions, avoiding=state)[
            START
        ]
        # Removing a state cannot raise the probability, so clamp any floating-point error.
        rows.append((state, count, probs[state], min(prob_without, probs[START])))
    return create_small_df(
        events.sparkSession,
        rows,
        "state string, visits bigint, subscribe_probability double, probability_without double",
    )


def count_transitions(events: DataFrame, goal: str) -> TransitionCounts:
    """Count the transitions between each pair of states across all journeys."""
    timeline = with_next(events, following="event_name")
    pairs = (
        with_running_count(timeline, "goals_so_far", is_event(goal))
        .filter(F.col("goals_so_far") == is_event(goal).cast("int"))
        .groupBy("event_name", F.coalesce("following", F.lit(EXIT)))
        .count()
    )
    # An event with no predecessor in its journey counts as a transition from the start state.
    transitions = Counter()
    for state, next_state, count in pairs.collect():
        transitions[START, state] += count
        if state != goal:
            transitions[state, next_state] += count
            transitions[START, next_state] -= count
    return +transitions


def _count_state_visits(transitions: TransitionCounts) -> Counter:
    visits = Counter()
    for (state, _), count in transitions.items():
        visits[state] += count
    return visits


def _absorption_probabilities(
    goal: str, transitions: TransitionCounts, avoiding: str | None = None
) -> dict[str, float]:
    visits = _count_state_visits(transitions)
    # Solve only for states that can reach the goal, so the others stay at exactly 0.
    can_reach_goal: set[str] = set()
    for _ in visits:
        can_reach_goal |= {
            a for a, b in transitions if a != avoiding and b in {goal, *can_reach_goal}
        }
    states = sorted(can_reach_goal)

    probs = dict.fromkeys(visits, 0.0)
    if states:
        targets = [*states, goal]
        matrix = np.array(
            [[transitions.get((a, b), 0) / visits[a] for b in targets] for a in states]
        )
        solution = np.linalg.solve(np.eye(len(states)) - matrix[:, :-1], matrix[:, -1])
        probs.update(zip(states, solution.clip(0, 1).tolist(), strict=True))
    return probs
