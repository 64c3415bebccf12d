"""Single-pass aggregation over several states of a table, such as its snapshots before and after a load.

All states are combined into one table, with a column per state that is null for rows not in that
state. Rows common to several states are therefore shuffled only once. In a summary, each state's column
holds that state's aggregates. Without `states`, tables and summaries have no state columns.
"""

from collections.abc import Callable, Hashable, Mapping, Sequence
from functools import reduce
from itertools import pairwise, product
from operator import add, or_
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlens.storage.scratch import materialize

Keys = Sequence[Column | str]

# Takes a summary function and its input tables, and returns the summary for one state.
Summarise = Callable[..., DataFrame]


class SharedSummaries:
    """Caches the summaries of one set of tables. Each is computed for all `states` on first request."""

    def __init__(self, states: Sequence[str]):
        self._states = states
        self._locks: dict[Hashable, Lock] = {}
        self._stored: dict[Hashable, DataFrame] = {}

    def of(self, state: str, only_changed: bool = False) -> Summarise:
        """Return a function that computes summaries as if the tables contained only the rows of `state`.

        With `only_changed`, keys whose aggregates are identical in all states are omitted.
        """

        def summarise(
            summary_fn: Callable[..., DataFrame], *tables: DataFrame
        ) -> DataFrame:
            summary = full_summary = self._store_once(
                summary_fn, lambda: summary_fn(*tables, states=self._states)
            )
            if only_changed:
                has_changed = reduce(
                    or_,
                    [
                        ~F.equal_null(*state_pair)
                        for state_pair in pairwise(self._states)
                    ],
                )
                summary = self._store_once(
                    (summary_fn, "changed"), lambda: full_summary.filter(has_changed)
                )
            return (
                summary.filter(F.col(state).isNotNull())
                .select("*", f"{state}.*")
                .drop(*self._states)
            )

        return summarise

    def _store_once(
        self, key: Hashable, build_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        with self._locks.setdefault(key, Lock()):
            if key not in self._stored:
                self._stored[key] = materialize(build_fn())
        return self._stored[key]


def tag_with_states(df: DataFrame, *states: str) -> DataFrame:
    """Flag every row of `df` as belonging to `states`, for a `union_all` with the rows of other states."""
    return df.withColumns(dict.fromkeys(states, F.lit(True)))


def aggregate_states(
    df: DataFrame,
    keys: Keys,
    agg_fn: Callable[[Column], Sequence[Column]],
    states: Sequence[str],
) -> DataFrame:
    """Aggregate by key and state, using the aliased expressions that `agg_fn` returns for each state's column."""
    agg_exprs = [
        F.when(F.count(state) > 0, F.struct(*agg_fn(F.col(state)))).alias(state)
        for state in states
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def aggregate_flags_by_key(
    df: DataFrame,
    keys: Keys,
    conditions: Mapping[str, Column],
    having: str,
    states: Sequence[str] = (),
) -> DataFrame:
    """Flag whether any row of a key meets each of the `conditions`, keeping keys whose `having` flag is true."""
    grouped = df.groupBy(*keys)
    if not states:
        return grouped.agg(
            *[
                F.bool_or(condition).alias(name)
                for name, condition in conditions.items()
            ]
        ).filter(having)
    # Encode all flags as a bitmask so they are shuffled as a single integer.
    flag_bits = {
        pair: 1 << position for position, pair in enumerate(product(states, conditions))
    }
    row_bits = [
        F.when(F.isnotnull(state) & conditions[name], bit).otherwise(0)
        for (state, name), bit in flag_bits.items()
    ]
    flags = {
        pair: F.bit_or(reduce(add, row_bits)).bitwiseAND(bit) != 0
        for pair, bit in flag_bits.items()
    }
    flags_by_state = {
        state: F.struct(*[flags[state, name].alias(name) for name in conditions])
        for state in states
    }
    summary = grouped.agg(
        *[
            F.when(flags[state, having], flags_by_state[state]).alias(state)
            for state in states
        ]
    )
    return summary.filter(reduce(or_, map(F.isnotnull, states)))
