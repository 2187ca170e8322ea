"""Estimate the probability that a session ends in a purchase, for each category and funnel step.

Each session is modelled as a sequence of (primary category, view or cart) states that ends at its first purchase or on
exit. The observed transitions define an absorbing Markov chain, and the results are its absorption probabilities.

States are hash-partitioned into blocks. In each iteration, a task solves one block's equations exactly, given bounds on
the probabilities outside the block (block Jacobi iteration). The lower and upper bounds start at 0 and 1 and are
tightened until they converge.
"""

import math
from contextlib import ExitStack

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tillstream.functions.clock import HOUR, time_bucket
from tillstream.functions.sql import named_columns, is_in
from tillstream.operators.combine import union_by_name
from tillstream.operators.rollups import IN_SESSION
from tillstream.operators.skew import Fold, salted_join, with_preceding_aggregates
from tillstream.schemas import EVENT_TYPES, POSITION
from tillstream.scratch import materialize, spooled

# The coefficient matrix for a block of this many states takes 8 MB.
BLOCK_STATES = 1_000
TOLERANCE = 1e-10

_STATE = ["primary_category", "step"]
_PURCHASE_STEP = 3


def purchase_probabilities(
    facts: DataFrame, states_per_block: int = BLOCK_STATES
) -> DataFrame:
    """Return ``visits`` and ``purchase_probability`` for each state visited in the current facts."""
    transitions = materialize(_count_transitions(facts))
    states = materialize(_aggregate_states(transitions))
    block_expr = f"pmod(xxhash64({{}}), {max(1, math.ceil(states.count() / states_per_block))})".format
    states = states.selectExpr("*", f"{block_expr('primary_category')} AS block")
    transient_edges = transitions.where(
        f"from_step IS NOT NULL AND step < {_PURCHASE_STEP}"
    ).selectExpr(
        "*",
        f"{block_expr('from_category')} AS block",
        f"block = {block_expr('primary_category')} AS is_inner",
    )
    intra_block = transient_edges.where("is_inner")
    cross_block = transient_edges.where("NOT is_inner")
    with ExitStack() as spool_stack:
        cross_block_bounds = cross_block.selectExpr("*", "0D AS low", "1D AS high")
        while True:
            with spool_stack.pop_all():
                bounds = spool_stack.enter_context(
                    spooled(_solve_blocks(states, intra_block, cross_block_bounds))
                )
            if bounds.where(f"high - low > {TOLERANCE}").isEmpty():
                break
            cross_block_bounds = salted_join(
                cross_block, bounds, _STATE, "from_category"
            )
        event_type_expr = "IF(step = 1, 'view', 'cart') AS event_type"
        prob_expr = "(low + high) / 2 AS purchase_probability"
        return materialize(
            bounds.selectExpr("primary_category", event_type_expr, "visits", prob_expr)
        )


def _count_transitions(facts: DataFrame) -> DataFrame:
    """Count transitions from each state to each state or purchase. The source state is null at the start of a session."""
    order_cols = ["event_time", "step", *POSITION, "ingested_at"]
    funnel_events = materialize(
        facts.where(f"{IN_SESSION} AND {is_in('event_type', EVENT_TYPES)}")
        .selectExpr(
            "*",
            "CASE event_type WHEN 'view' THEN 1 WHEN 'cart' THEN 2 ELSE 3 END AS step",
        )
        .select("user_session", "primary_category", *order_cols)
    )
    events_with_previous = with_preceding_aggregates(
        funnel_events,
        keys=["user_session"],
        block=time_bucket("event_time", HOUR),
        order=order_cols,
        previous=Fold("max", f"struct({', '.join(order_cols)}, primary_category)"),
        furthest_step=Fold("max", "step"),
    )
    return (
        events_with_previous.where(f"furthest_step IS DISTINCT FROM {_PURCHASE_STEP}")
        .groupBy(
            *named_columns(
                from_category="previous.primary_category", from_step="previous.step"
            ),
            *_STATE,
        )
        .agg(*named_columns(times="count(*)"))
    )


def _aggregate_states(transitions: DataFrame) -> DataFrame:
    """Count each state's ``visits`` and how many of them were directly followed by a purchase."""
    visits = transitions.where(f"step < {_PURCHASE_STEP}").selectExpr(
        *_STATE, "times AS visits"
    )
    purchases = transitions.where(
        f"step = {_PURCHASE_STEP} AND from_step IS NOT NULL"
    ).selectExpr(
        "from_category AS primary_category", "from_step AS step", "times AS purchases"
    )
    return (
        union_by_name([visits, purchases])
        .groupBy(*_STATE)
        .agg(
            *named_columns(
                visits="sum(visits)", purchases="coalesce(sum(purchases), 0)"
            )
        )
    )


def _solve_blocks(
    states: DataFrame, intra_block: DataFrame, cross_block_bounds: DataFrame
) -> DataFrame:
    """Solve each block's linear system for the lower and upper probability bounds.

    For each state s, with t ranging over states inside the block and u over states outside it:
    visits(s) p(s) - sum(times(s, t) p(t)) = purchases(s) + sum(times(s, u) bound(u)).
    """

    def solve_block(pdf: pd.DataFrame) -> pd.DataFrame:
        nodes = pdf[pdf["times"].isna()].set_index(_STATE)
        edges = pdf[pdf["times"].notna()]
        edge_keys = (["from_category", "from_step"], _STATE)
        matrix = np.diag(nodes["visits"].to_numpy(float))
        matrix[
            tuple(
                nodes.index.get_indexer(pd.MultiIndex.from_frame(edges[key]))
                for key in edge_keys
            )
        ] -= edges["times"]
        nodes[["low", "high"]] = np.linalg.solve(matrix, nodes[["low", "high"]]).clip(
            0, 1
        )
        return nodes[["visits", "low", "high"]].reset_index()

    cross_block_terms = cross_block_bounds.select(
        "block",
        *named_columns(
            primary_category="from_category",
            step="from_step",
            low="times * low",
            high="times * high",
        ),
    )
    constants = (
        union_by_name(
            [
                states.selectExpr(
                    "*", "double(purchases) AS low", "double(purchases) AS high"
                ),
                cross_block_terms,
            ]
        )
        .groupBy("block", *_STATE)
        .agg(*named_columns(visits="sum(visits)", low="sum(low)", high="sum(high)"))
    )
    schema = "primary_category STRING, step INT, visits BIGINT, low DOUBLE, high DOUBLE"
    return (
        union_by_name([constants, intra_block])
        .groupBy("block")
        .applyInPandas(solve_block, schema)
    )
