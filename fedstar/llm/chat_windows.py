"""Compute conversation window boundaries, and split very long conversations across tasks without changing them.

Windows are packed greedily, so each boundary depends on all previous windows. However, a block of turns needs only
one piece of incoming state: the token count of the current window. Each block therefore computes a state transition
table over all possible counts, and a parallel prefix scan over those tables gives every block its actual entry state.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fedstar.operators.grouping import aggregate_by
from fedstar.operators.joins import lookup
from fedstar.sources.scratch import pin, temporary_pins


@dataclass(frozen=True)
class WindowConfig:
    """Configuration for splitting a conversation into windows.

    Attributes:
        budget: Maximum tokens per window. Turns are never truncated, so a turn that exceeds the budget together
            with the system turn gets its own oversized window.
        history_turns: Maximum number of previous turns repeated as history in a window.
        history_tokens: Maximum total tokens in those history turns.
        section_turns: Approximate number of a conversation's turns formatted per task. Does not affect the windows.
    """

    budget: int = 1024
    history_turns: int = 2
    history_tokens: int = 256
    section_turns: int = 256


def select_context_turns(
    token_counts: Sequence[int],
    start: int,
    system_index: int | None,
    rules: WindowConfig,
) -> list[int]:
    """Return the context turn indices for a window at `start`: the system turn and the most recent turns that fit."""
    retained = (
        [system_index] if system_index is not None and system_index < start else []
    )
    history = []
    remaining_tokens = min(
        rules.history_tokens,
        rules.budget - sum(token_counts[i] for i in [*retained, start]),
    )
    for i in reversed(range(max(start - rules.history_turns, 0), start)):
        if i != system_index:
            if (remaining_tokens := remaining_tokens - token_counts[i]) < 0:
                break
            history.insert(0, i)
    return retained + history


def split_into_windows(
    token_counts: Sequence[int],
    start: int,
    system_index: int | None,
    rules: WindowConfig,
) -> Iterator[tuple]:
    """Yield context and new turn indices for each window from `start`. Prefix sums find the longest span that fits."""
    prefix_sums = list(accumulate(token_counts, initial=0))
    while start < len(token_counts):
        context_indices = select_context_turns(token_counts, start, system_index, rules)
        remaining_tokens = rules.budget - sum(token_counts[i] for i in context_indices)
        end = max(
            bisect_right(prefix_sums, prefix_sums[start] + remaining_tokens) - 1,
            start + 1,
        )
        yield context_indices, range(start, end)
        start = end


def sections(turns_df: DataFrame, rules: WindowConfig) -> DataFrame:
    """Map each turn's `place` to its `section`, with an `is_context` row for each later section that needs it.

    `turns_df` holds materialised rows of `conversation`, `role`, `tokens` and `place` (a global row number). A section
    contains the windows that start in one block of turns, and is identified by the first `place` in that block.
    """
    first_system_expr = "min(IF(role = 'system', struct(place, tokens), NULL))"
    metadata_df = aggregate_by(
        turns_df, ["conversation"], first="min(place)", system=first_system_expr
    )
    enriched_df = lookup(
        turns_df.select("conversation", "place", "tokens"),
        metadata_df,
        ["conversation"],
    )
    first_block_expr, last_block_expr = (
        f"(place - first + {offset}) DIV {rules.section_turns}"
        for offset in (0, rules.history_turns)
    )
    exploded_df = enriched_df.selectExpr(
        "*", f"explode(sequence({first_block_expr}, {last_block_expr})) AS block"
    )
    block_turns_expr = "sort_array(array_distinct(array_compact(collect_list(struct(place, tokens)) || array(system))))"
    block_start_expr = f"first + block * {rules.section_turns}"
    grouped_df = aggregate_by(
        exploded_df,
        ["first", "block", "system"],
        known=block_turns_expr,
        start=block_start_expr,
        last="max(place)",
    )
    blocks_df = grouped_df.where("last >= start").selectExpr(
        "first", "block", "struct(known, start, system.place) AS turns"
    )

    # The current window's state is `section * radix + tokens`. In transition tables, section 0 is the entry section.
    radix = rules.budget + 2

    def iter_states(block: dict, states: np.ndarray) -> Iterator[np.ndarray]:
        positions, token_counts = zip(
            *(turn.values() for turn in block["known"]), strict=True
        )
        system_index = positions.index(block["place"]) if block["place"] else None
        for i, position in enumerate(positions):
            if 0 <= position - block["start"] < rules.section_turns:
                new_window_tokens = min(
                    sum(
                        token_counts[k]
                        for k in [
                            *select_context_turns(token_counts, i, system_index, rules),
                            i,
                        ]
                    ),
                    radix - 1,
                )
                fits = states % radix + token_counts[i] <= rules.budget
                yield (
                    states := np.where(
                        fits,
                        states + token_counts[i],
                        block["start"] * radix + new_window_tokens,
                    )
                )

    @F.arrow_udf("array<bigint>")
    def compute_exit_states(block_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(iter_states(block, np.arange(radix)))[-1]
                for block in block_batch.to_pylist()
            ],
            pa.list_(pa.int64()),
        )

    @F.arrow_udf("array<bigint>")
    def compute_turn_sections(
        block_batch: pa.Array, entry_states: pa.Array
    ) -> pa.Array:
        state_sequences = map(
            iter_states, block_batch.to_pylist(), entry_states.to_numpy()
        )
        return pa.array(
            [np.array(list(states)) // radix for states in state_sequences],
            pa.list_(pa.int64()),
        )

    with temporary_pins(turns_df.sparkSession) as temp_pin:
        blocks_df = temp_pin(blocks_df)
        transitions_df = temp_pin(
            blocks_df.select(
                "first", "block", compute_exit_states("turns").alias("exits")
            )
        )
        transition_expr = f"s -> exits[int(s % {radix})] + IF(exits[int(s % {radix})] < {radix}, s - s % {radix}, 0)"
        for level in range(blocks_df.selectExpr("max(block)").first()[0].bit_length()):
            preceding_df = transitions_df.selectExpr(
                "first", f"block + {1 << level} AS block", "exits AS before"
            ).hint("merge")
            composed_expr = (
                f"coalesce(transform(before, {transition_expr}), exits) AS exits"
            )
            transitions_df = temp_pin(
                transitions_df.join(
                    preceding_df, ["first", "block"], "left"
                ).selectExpr("first", "block", composed_expr)
            )
        entry_states_df = transitions_df.selectExpr(
            "first", "block + 1 AS block", f"exits[{radix - 1}] AS entry"
        )
        blocks_with_state_df = blocks_df.join(
            entry_states_df, ["first", "block"], "left"
        ).fillna(radix - 1, "entry")
        turn_sections_df = blocks_with_state_df.select(
            "first", "turns.*", F.posexplode(compute_turn_sections("turns", "entry"))
        )
        assignments_df = temp_pin(
            turn_sections_df.selectExpr(
                "first", "place AS system", "start + pos AS place", "col AS section"
            )
        )
        section_starts_df = aggregate_by(
            assignments_df, ["section", "first", "system"], start="min(place)"
        )
        history_expr = (
            f"sequence(greatest(start - {rules.history_turns}, first), start)"
        )
        context_df = section_starts_df.selectExpr(
            "*", f"explode(array_distinct({history_expr} || array(system))) AS place"
        )
        context_df = context_df.where("place < start").selectExpr(
            "place", "section", "true AS is_context"
        )
        return pin(
            context_df.union(assignments_df.selectExpr("place", "section", "false"))
        )
