"""Model each job's task lifecycle as a Markov chain."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.analytics.tasks import transitions
from faultlens.functions.events import FINISH, KILL, SUBMIT

_STATES = range(SUBMIT, KILL + 1)
_TRANSIENT_STATES = range(SUBMIT, FINISH)
_TRANSITIONS = [(src, dst) for src in _TRANSIENT_STATES for dst in _STATES]


def finish_probability(task_events: DataFrame, steps: int = 30) -> DataFrame:
    """Return per-job probabilities that a submitted task has finished or been killed after ``steps`` transitions.

    Probabilities are estimated from each job's observed transitions. FINISH, KILL and states the job never leaves are
    absorbing. Each transition matrix is stored in one row as ``step_<from>_<to>`` columns and raised to the power
    ``steps`` by repeated squaring, with no additional shuffle.
    """
    counts = (
        F.expr(f"count_if(from_type = {src} AND to_type = {dst}) AS n_{src}_{dst}")
        for src, dst in _TRANSITIONS
    )
    jobs = (
        transitions(task_events)
        .groupBy("job_id")
        .agg(F.count("*").alias("transitions"), *counts)
    )
    chains = jobs.select(
        "job_id",
        "transitions",
        *(_chance(src, dst).alias(f"step_{src}_{dst}") for src, dst in _TRANSITIONS),
        *(F.lit(float(state == SUBMIT)).alias(f"at_{state}") for state in _STATES),
    )
    for bit in range(steps.bit_length()):
        if steps >> bit & 1:
            chains = chains.withColumns(_apply_transition_matrix(["at"]))
        chains = chains.withColumns(
            _apply_transition_matrix(f"step_{src}" for src in _TRANSIENT_STATES)
        )
    probabilities = (
        F.col(f"at_{FINISH}").alias("finish_probability"),
        F.col(f"at_{KILL}").alias("kill_probability"),
    )
    return chains.select("job_id", "transitions", *probabilities)


def _chance(src: int, dst: int) -> Column:
    total_outgoing = " + ".join(f"n_{src}_{state}" for state in _STATES)
    return F.expr(
        f"coalesce(try_divide(n_{src}_{dst}, {total_outgoing}), {int(src == dst)}D)"
    )


def _apply_transition_matrix(vectors: Iterable[str]) -> dict[str, Column]:
    """Multiply each vector, stored as ``<vector>_<state>`` columns, by the transition matrix."""

    def next_state_probability(vector: str, dst: int) -> Column:
        terms = [f"{vector}_{src} * step_{src}_{dst}" for src in _TRANSIENT_STATES]
        return F.expr(
            " + ".join(
                terms if dst in _TRANSIENT_STATES else [*terms, f"{vector}_{dst}"]
            )
        )

    return {
        f"{vector}_{dst}": next_state_probability(vector, dst)
        for vector in vectors
        for dst in _STATES
    }
