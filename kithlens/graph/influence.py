"""PageRank over the visit log."""

import math
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens.graph.blocks import Block, LinkBlocks
from kithlens.graph.network import visit_links
from kithlens.operators.aggregates import sum_by
from kithlens.operators.joins import union_all
from kithlens.operators.packed import (
    ColumnArrays,
    block_metric,
    filter_packed_tables,
    unpack,
)
from kithlens.storage.scratch import ScratchParts, ScratchTable, materialize

# Number of previous iterations used to extrapolate the next estimate.
HISTORY_SIZE = 8


def page_influence(
    access_log: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each user's PageRank `score`, weighting edges by visit count and ignoring self-visits. Scores sum to 1.

    Dangling nodes distribute their score uniformly. That only scales the solution, so the job
    solves x = 1 + damping * (incoming contributions from x) and normalises at the end.
    It stops once no score's relative change in an iteration exceeds `tolerance`.

    Each iteration propagates only the residual, which is its increment to the estimate. Every few
    iterations, the job restarts from the combination of recent estimates that minimises the residual
    (reduced rank extrapolation), which takes far fewer passes over the edges than plain iteration.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    links = materialize(visit_links(access_log))
    endpoints = union_all(
        [
            links.select("source", "visits").toDF("id", "made"),
            links.select(F.col("target").alias("id")),
        ]
    )
    nodes = materialize(sum_by(endpoints, ["id"]))
    state_table = ScratchTable(access_log.sparkSession)
    history = ScratchParts(access_log.sparkSession)
    if nodes.isEmpty():
        return nodes.select("id", F.lit(0.0).alias("score"))

    # Plain iteration is guaranteed to converge, so fall back to it if extrapolation takes as many steps.
    max_extrapolation_steps = math.log(tolerance) / math.log(damping)
    with LinkBlocks(links, nodes) as blocks:
        estimate, residual = (
            nodes.select("id", F.lit(value).alias("value")) for value in (0.0, 1.0)
        )
        state = state_table.store(
            blocks.pack(estimate, "guess").union(blocks.pack(residual, "residual 0"))
        )
        for completed_steps in count(0, HISTORY_SIZE):
            residual = filter_packed_tables(state, "residual 0")
            for step in range(HISTORY_SIZE):
                messages = blocks.send(
                    partial(_compute_contributions, step=step), residual
                )
                residual = history.add(
                    blocks.update(
                        partial(_propagate_residual, step=step, damping=damping),
                        residual,
                        messages,
                    )
                )
            cells = unpack(
                blocks.update(_residual_dot_products, state, history.read()),
                "products",
                "cell bigint, value double",
            )
            gram_matrix = np.reshape(
                [value for _, value in sorted(sum_by(cells, ["cell"]).collect())],
                (HISTORY_SIZE + 1, -1),
            )
            should_extrapolate = (
                completed_steps < max_extrapolation_steps and np.diag(gram_matrix).all()
            )
            weights = (
                _extrapolation_weights(gram_matrix)
                if should_extrapolate
                else np.eye(HISTORY_SIZE + 1)[-1]
            )
            extrapolated = blocks.update(
                partial(_extrapolate, weights=weights), state, history.read()
            )
            state = state_table.store(
                extrapolated,
                change=F.max(block_metric("change")),
                total=F.sum(block_metric("total")),
            )
            history.discard()
            if state_table.metrics["change"] <= tolerance:
                scores = blocks.update(
                    partial(_normalised_scores, total=state_table.metrics["total"]),
                    state,
                )
                return materialize(unpack(scores, "scores", "id bigint, score double"))


def _compute_contributions(block: Block, step: int) -> ColumnArrays:
    """Return each node's contribution per outgoing visit.

    Single precision is sufficient because `_propagate_residual` carries the rounding error forward.
    """
    contribution = block.column(f"residual {step}", "value") / np.maximum(
        block.column("nodes", "made"), 1
    )
    return {"share": contribution.astype(np.float32)}


def _residual_to_propagate(block: Block, step: int) -> np.ndarray:
    """Return the portion of the residual that an iteration propagates and adds to the estimate."""
    return _compute_contributions(block, step)["share"].astype(np.float64) * np.maximum(
        block.column("nodes", "made"), 1
    )


def _propagate_residual(
    block: Block, step: int, damping: float
) -> dict[str, ColumnArrays]:
    """Compute the residual for the next iteration."""
    contributions = block.incoming("share").astype(np.float64) * block.column(
        "links", "visits"
    )
    incoming_totals = np.bincount(block.targets, contributions, len(block.ids))
    rounding_error = block.column(f"residual {step}", "value") - _residual_to_propagate(
        block, step
    )
    return {
        f"residual {step + 1}": {"value": rounding_error + damping * incoming_totals}
    }


def _iteration_history(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimates and residuals since the last extrapolation, one row per iteration."""
    estimates = np.cumsum(
        [
            block.column("guess", "value"),
            *[_residual_to_propagate(block, step) for step in range(HISTORY_SIZE)],
        ],
        axis=0,
    )
    return estimates, np.array(
        [block.column(f"residual {step}", "value") for step in range(HISTORY_SIZE + 1)]
    )


def _residual_dot_products(block: Block) -> dict[str, ColumnArrays]:
    """Compute the pairwise dot products of the residuals, scaled so that the most visited pages do not dominate."""
    estimates, residuals = _iteration_history(block)
    gram_matrix = (residuals / np.maximum(estimates[-1], 1)) @ residuals.T
    return {
        "products": {"cell": np.arange(gram_matrix.size), "value": gram_matrix.ravel()}
    }


def _extrapolate(block: Block, weights: np.ndarray) -> dict[str, ColumnArrays | float]:
    """Return the extrapolated estimate and residual, with the next iteration's maximum relative `change` and `total`."""
    estimate, residual = (
        history[-1] + weights @ (history - history[-1])
        for history in _iteration_history(block)
    )
    next_estimate = estimate + residual
    metrics = {
        "change": float(np.max(np.abs(residual) / np.maximum(next_estimate, 1))),
        "total": float(next_estimate.sum()),
    }
    return {"guess": {"value": estimate}, "residual 0": {"value": residual}, **metrics}


def _normalised_scores(block: Block, total: float) -> dict[str, ColumnArrays]:
    raw_scores = block.column("guess", "value") + block.column("residual 0", "value")
    return {"scores": {"id": block.ids, "score": raw_scores / total}}


def _extrapolation_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Solve for the weights, summing to 1, that minimise the norm of a weighted sum of vectors with this Gram matrix."""
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms) + 1e-10 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return weights / weights.sum()
