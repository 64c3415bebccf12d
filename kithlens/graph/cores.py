"""K-core decomposition of the friendship graph.

Large graphs are first processed in block-wise sweeps, whose cost is independent of how many estimates
decrease. If those do not converge, the remaining updates are tracked in a changelog of (id, level, n, own)
histogram bins. Summed over the log, `n` is the number of the user's neighbours whose estimate equals that
level, and `own` is the user's degree at the level of their own estimate and 0 elsewhere.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithlens.graph.blocks import Block, LinkBlocks
from kithlens.graph.links import LinkIndex
from kithlens.graph.network import FriendGraph
from kithlens.operators.aggregates import sum_by
from kithlens.operators.packed import (
    ColumnArrays,
    block_metric,
    filter_packed_tables,
    unpack,
)
from kithlens.storage.scratch import ScratchParts, ScratchTable, materialize

# Compact the changelog into the histograms after this many iterations.
STEPS_PER_FOLD = 12

# Users with the same estimate are peeled in a single task if they have at most this many edges in total.
MAX_LEVEL_LINKS = 2_000_000

# Graphs with fewer friendships than this are not worth partitioning into blocks.
MIN_SWEPT_PAIRS = 50_000

# After this many sweeps only narrow cascades remain, and the changelog phase completes them.
MAX_SWEEPS = 100

# Once fewer than this fraction of estimates decrease, sweeps also peel users whose slack is at most the
# threshold. Slack is the number of neighbours a user can lose without their estimate decreasing.
CASCADE_FRACTION = 0.2
LOW_SLACK_THRESHOLD = 3

_HISTOGRAM_KEYS = ["id", "level"]


def friend_core_numbers(
    graph: FriendGraph, max_level_links: int = MAX_LEVEL_LINKS
) -> DataFrame:
    """Compute each user's core number: the largest k for which they belong to a subgraph of minimum degree k.

    Each estimate starts at the user's degree and is lowered to the h-index of their neighbours'
    estimates (the largest k such that k of them are at least k) until convergence. An iteration
    shuffles the histograms of users who received updates, and logs only the deltas from users whose
    estimate decreased.

    Most decreases trigger a long cascade among users with the same estimate. An updated level that
    fits in one task is therefore processed as a whole, completing its cascade in one iteration.
    Sweeps do the same for the lowest-slack users of a level, regardless of its size.
    `max_level_links` affects only the execution plan.
    """
    estimates = graph.degrees.toDF("id", "estimate")
    if graph.pairs.count() >= MIN_SWEPT_PAIRS:
        estimates, converged = _run_sweeps(graph, max_level_links)
        if converged:
            return graph.degrees.join(estimates.toDF("id", "core_number"), "id")
    changelog = ScratchParts(graph.spark)
    compacted_log = ScratchParts(graph.spark)
    estimate_table = ScratchTable(graph.spark)
    with graph.link_index() as index:
        deltas = index.follow(estimates).selectExpr(
            "stack(2, target, estimate, 1L, 0L, source, estimate, 0L, 1L)"
        )
        while True:
            changes = changelog.add(
                sum_by(deltas.toDF(*_HISTOGRAM_KEYS, "n", "own"), _HISTOGRAM_KEYS),
                lowest=F.min("level"),
            )
            people = _update_estimates(changelog.read(), changes, max_level_links)
            people = estimate_table.store(
                people, fallen=F.count_if(F.col("core") < F.col("previous"))
            )
            if not estimate_table.metrics["fallen"]:
                break
            deltas = _histogram_deltas(people, index)
            if len(changelog.parts) > STEPS_PER_FOLD:
                compacted_log.add(
                    _compact_histograms(
                        changelog.read(), final_up_to=changelog.metrics["lowest"]
                    )
                )
                changelog.discard()
                changelog, compacted_log = compacted_log, changelog
    return graph.degrees.join(
        changelog.read()
        .filter("own > 0")
        .groupBy("id")
        .agg(_last_sent_estimate().alias("core_number")),
        "id",
    )


def _run_sweeps(graph: FriendGraph, max_level_links: int) -> tuple[DataFrame, bool]:
    """Run the block-wise sweeps and return (id, estimate) rows and whether the estimates converged."""
    state_table = ScratchTable(graph.spark)
    cascade_table = ScratchTable(graph.spark)
    levels = range(0)
    decrease_metrics = {
        "fallen": F.sum(block_metric("fallen")),
        "lowest": F.min(block_metric("lowest")),
        "highest": F.max(block_metric("highest")),
    }
    cascade_threshold = CASCADE_FRACTION * graph.degrees.count()
    with LinkBlocks(
        graph.links.toDF("source", "target"), graph.degrees.select("id")
    ) as blocks:
        initial_state = graph.degrees.selectExpr(
            "id", "int(friends) AS estimate", "0Y AS slack"
        )
        state = [state_table.store(blocks.pack(initial_state, "state"))]
        for _ in range(MAX_SWEEPS):
            sweep = partial(
                _sweep, levels=levels, quota=max_level_links // blocks.count
            )
            sweep_result = state_table.store(
                blocks.update(sweep, *state, blocks.send(_current_estimates, *state)),
                **decrease_metrics,
            )
            state = [filter_packed_tables(sweep_result, "state")]
            if not state_table.metrics["fallen"]:
                break
            if levels:
                low_slack_links = unpack(
                    sweep_result,
                    "fragile",
                    "source bigint, target bigint, previous int, slack bigint",
                )
                state.append(
                    cascade_table.store(
                        blocks.pack(_peel_levels(low_slack_links), "lowered")
                    )
                )
            if state_table.metrics["fallen"] < cascade_threshold:
                levels = range(
                    int(state_table.metrics["lowest"]),
                    int(state_table.metrics["highest"]) + 1,
                )
        final_state = blocks.update(
            lambda block: {"final": {"id": block.ids, **_current_estimates(block)}},
            *state,
        )
        final_state = unpack(
            final_state, "final", "id bigint, estimate int, slack tinyint"
        )
        return (
            materialize(final_state.selectExpr("id", "bigint(estimate) AS estimate")),
            not state_table.metrics["fallen"],
        )


def _current_estimates(block: Block) -> ColumnArrays:
    """Return each user's estimate with the latest cascades applied, and their last known slack."""
    estimate, slack = (
        block.column("state", name).copy() for name in ("estimate", "slack")
    )
    peeled_indices = block.ids.searchsorted(block.column("lowered", "id"))
    estimate[peeled_indices], slack[peeled_indices] = (
        np.minimum(estimate[peeled_indices], block.column("lowered", "lowered")),
        0,
    )
    return {"estimate": estimate, "slack": slack}


def _sweep(block: Block, levels: range, quota: int) -> dict[str, ColumnArrays | float]:
    """Compute a block's new `state` and metrics on the estimates that decreased.

    Also emits `fragile`: up to `quota` of the lowest-slack edges within each of `levels`.
    """
    current = _current_estimates(block)
    targets = block.targets
    neighbour_estimates = block.incoming("estimate")
    estimate = current["estimate"]
    target_estimates = current["estimate"][targets]
    # Build a histogram of neighbour estimates per user, with one bin per level from their own estimate down to 1.
    starts = estimate.cumsum() - estimate
    bins = np.bincount(
        starts[targets] + np.maximum(target_estimates - neighbour_estimates, 0),
        minlength=estimate.sum(),
    )
    at_or_above = bins.cumsum()
    at_or_above -= np.repeat(at_or_above[starts] - bins[starts], estimate)
    level = np.repeat(starts + estimate, estimate) - np.arange(len(bins))
    core = np.maximum.reduceat(np.minimum(level, at_or_above), starts)
    slack = np.minimum(
        at_or_above[starts + estimate - core] - core, LOW_SLACK_THRESHOLD + 1
    )
    result = {
        "state": {"estimate": core.astype(np.int32), "slack": slack.astype(np.int8)}
    }
    if len(decreased := estimate[core < estimate]):
        result |= {
            "fallen": float(len(decreased)),
            "lowest": float(decreased.min()),
            "highest": float(decreased.max()),
        }
    if levels:
        link_slack = np.maximum(block.incoming("slack"), current["slack"][targets])
        candidates = np.flatnonzero(
            (target_estimates == neighbour_estimates)
            & (link_slack <= LOW_SLACK_THRESHOLD)
        )
        candidates = candidates[
            (target_estimates[candidates] >= levels.start)
            & (target_estimates[candidates] < levels.stop)
        ]
        candidates = candidates[
            np.lexsort((link_slack[candidates], target_estimates[candidates]))
        ]
        candidates = candidates[
            np.arange(len(candidates))
            - target_estimates[candidates].searchsorted(target_estimates[candidates])
            < quota
        ]
        result["fragile"] = {
            "source": block.ids[targets[candidates]],
            "target": block.per_link(block.column("senders", "source"))[candidates],
            "previous": target_estimates[candidates],
            "slack": (at_or_above[starts] - estimate)[targets[candidates]],
        }
    return result


def _last_sent_estimate() -> Column:
    """Return an aggregate over a user's histogram bins that gives the estimate last sent to their neighbours."""
    return F.min(F.when(F.col("own") > 0, F.col("level")))


def _update_estimates(
    histograms: DataFrame, changes: DataFrame, max_level_links: int
) -> DataFrame:
    """Return (id, previous, core, slack, peel) for users in `changes` and all users in small levels that changed.

    `core` is the new estimate, and `slack` is the number of neighbours beyond what the previous estimate requires.
    """
    level_changes = histograms.filter("own != 0")
    level_sizes = sum_by(level_changes.select("level", "own"), ["level"]).filter(
        F.col("own").between(1, max_level_links)
    )
    small_levels = level_sizes.join(
        changes.filter("own != 0").select("level").distinct(), "level", "left_semi"
    )
    small_level_users = (
        level_changes.filter("own > 0")
        .join(small_levels, "level", "left_semi")
        .select("id", F.col("level").alias("small"))
    )
    affected_users = changes.select("id", F.lit(None).alias("small")).union(
        small_level_users
    )
    affected_users = affected_users.groupBy("id").agg(F.min("small").alias("small"))

    user_window = Window.partitionBy("id")
    level = F.col("level")
    previous = F.col("previous")
    windowed = histograms.join(affected_users, "id").withColumns(
        {
            "at_or_above": F.sum("n").over(user_window.orderBy(level.desc())),
            "previous": _last_sent_estimate().over(user_window),
        }
    )
    return windowed.groupBy("id", "previous").agg(
        F.max(F.least(level, "at_or_above", previous)).alias("core"),
        (F.sum(F.when(level >= previous, F.col("n"))) - previous).alias("slack"),
        F.min("small").eqNullSafe(previous).alias("peel"),
    )


def _histogram_deltas(people: DataFrame, index: LinkIndex) -> DataFrame:
    """Return histogram deltas for users whose estimate decreased, directly or by cascade, and for their neighbours."""
    new_estimates = people.join(
        _compute_cascades(people, index), "id", "left"
    ).withColumn("core", F.least("core", "lowered"))
    # Each edge also contributes one unit of its source's `own`, so the decreased estimates are scanned only once.
    return index.follow(new_estimates.filter("core < previous")).selectExpr(
        "stack(4, target, previous, -1L, 0L, target, core, 1L, 0L, source, previous, 0L, -1L, source, core, 0L, 1L)"
    )


def _compute_cascades(people: DataFrame, index: LinkIndex) -> DataFrame:
    """Return (id, lowered) for users removed from small levels by repeatedly peeling those with too few neighbours."""
    members = people.filter("peel").select("id", "previous", "slack")
    return _peel_levels(
        index.follow(members).join(
            members.selectExpr("id AS target", "previous"), ["target", "previous"]
        )
    )


def _peel_levels(inside: DataFrame) -> DataFrame:
    """Peel each level and return (id, lowered) for the removed users.

    `inside` holds some or all of the intra-level edges, and its `slack` column refers to the source.
    """

    def peel_level(links: pa.Table) -> pa.Table:
        links = links.take(np.argsort(links["source"].to_numpy()))
        ids, starts, degrees = np.unique(
            links["source"].to_numpy(), return_index=True, return_counts=True
        )
        # Targets with unknown slack map to a trailing sentinel whose slack never becomes negative.
        targets = (
            pc.index_in(links["target"], pa.array(ids)).fill_null(len(ids)).to_numpy()
        )
        slack = np.append(links["slack"].to_numpy()[starts], len(links))
        frontier = np.flatnonzero(slack < 0)
        while len(frontier):
            counts = degrees[frontier]
            neighbours = targets[
                np.repeat(starts[frontier] + counts - counts.cumsum(), counts)
                + np.arange(counts.sum())
            ]
            neighbours, decrements = np.unique(
                neighbours[slack[neighbours] >= 0], return_counts=True
            )
            slack[neighbours] -= decrements
            frontier = neighbours[slack[neighbours] < 0]
        peeled_ids = ids[slack[:-1] < 0]
        return pa.table(
            {
                "id": peeled_ids,
                "lowered": np.full(len(peeled_ids), links["previous"][0].as_py() - 1),
            }
        )

    return inside.groupBy("previous").applyInArrow(
        peel_level, "id bigint, lowered bigint"
    )


def _compact_histograms(histograms: DataFrame, final_up_to: int) -> DataFrame:
    """Merge the bins above each user's estimate into the estimate's bin, keeping only that bin if it is final.

    Estimates up to `final_up_to` are final, as none can drop below the lowest level in the latest deltas.
    """
    level, core = F.col("level"), F.col("core")
    with_estimates = histograms.withColumn(
        "core", _last_sent_estimate().over(Window.partitionBy("id"))
    )
    required_bins = with_estimates.filter((core > final_up_to) | (level >= core))
    return sum_by(
        required_bins.select("id", F.least(level, core).alias("level"), "n", "own"),
        _HISTOGRAM_KEYS,
    ).filter("n + own > 0")
