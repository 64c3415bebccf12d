"""Block-partitioned graph message passing that avoids shuffling one row per edge.

Nodes are hash-partitioned into blocks, and each block stores its incoming edges. A step sends each
node's value once per destination block, where it is expanded into a per-edge array. Tables are
shuffled in packed form; see `kithlens.operators.packed`.
"""

import math
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from kithlens.operators.packed import (
    PACKED_SCHEMA,
    ColumnArrays,
    BlockData,
    block_id_column,
    group_by_block,
    filter_packed_tables,
    pack,
    build_packed_rows,
)
from kithlens.storage.scratch import materialize

# Each extra block receives another copy of most values, so exceed this count only if blocks grow too large.
USUAL_BLOCKS = 8
MIN_BLOCK_LINKS = 100_000
MAX_BLOCK_LINKS = 12_000_000


class Block(BlockData):
    """Task-local view of a block: its `nodes` and `links` tables, plus the step's input tables."""

    @property
    def ids(self) -> np.ndarray:
        """The node ids in this block."""
        return self.column("nodes", "id")

    @property
    def targets(self) -> np.ndarray:
        """The index in `ids` of each edge's target node."""
        return self.column("links", "target")

    def per_link(self, values: np.ndarray) -> np.ndarray:
        """Expand one value per row of `senders` into one value per edge."""
        return np.repeat(values, self.column("senders", "links"))

    def incoming(self, name: str) -> np.ndarray:
        """Return the value sent by each edge's source node."""
        return self.per_link(self.column("inbox", name))


class LinkBlocks:
    """A graph of materialized (source, target, ...) edges and (id, ...) nodes, partitioned once for all steps.

    All values must be non-null numbers. Partitions lost with an executor are recomputed from
    materialized tables. Use as a context manager.
    """

    def __init__(self, links: DataFrame, nodes: DataFrame):
        num_links = links.count()
        self.count = max(
            1,
            min(USUAL_BLOCKS, num_links // MIN_BLOCK_LINKS),
            math.ceil(num_links / MAX_BLOCK_LINKS),
        )
        links = self.pack(
            links.withColumn("origin", block_id_column("source", self.count)),
            "links",
            "target",
        )
        link_tables = materialize(
            self._by_block(links, self.pack(nodes, "nodes")).applyInArrow(
                _build_link_tables, PACKED_SCHEMA
            )
        )
        routes = self._by_block(
            filter_packed_tables(link_tables, "nodes", "wanted")
        ).applyInArrow(_build_routing_table, PACKED_SCHEMA)
        self._links, self._routes = self._keep(
            link_tables.filter(F.col("name") != "wanted")
        ), self._keep(routes)

    def pack(self, rows: DataFrame, name: str, key: str = "id") -> DataFrame:
        """Pack `rows` as the table `name`, assigning blocks by the node id in column `key`."""
        return pack(rows, name, block_id_column(key, self.count))

    def send(
        self, message_fn: Callable[[Block], ColumnArrays], *tables: DataFrame
    ) -> DataFrame:
        """Route each node's values from `message_fn` to its destination blocks as the packed table `inbox`."""

        def route_messages(routes: pa.Table, inputs: pa.Table) -> pa.Table:
            block = Block(routes, inputs)
            messages = pa.table(message_fn(block))
            return build_packed_rows(
                (target_block, "inbox", block.number, messages.take(route["node"]))
                for target_block, route in block.parts("route")
            )

        return (
            self._routes.groupBy("block")
            .cogroup(self._by_block(*tables))
            .applyInArrow(route_messages, PACKED_SCHEMA)
        )

    def update(
        self,
        step: Callable[[Block], Mapping[str, ColumnArrays | float]],
        *tables: DataFrame,
    ) -> DataFrame:
        """Apply `step` to each block's edges and partition of `tables`, and pack the resulting tables and scalars."""

        def apply_step(links: pa.Table, inputs: pa.Table) -> pa.Table:
            block = Block(links, inputs)
            return build_packed_rows(
                (block.number, name, 0, content)
                for name, content in step(block).items()
            )

        return (
            self._links.groupBy("block")
            .cogroup(self._by_block(*tables))
            .applyInArrow(apply_step, PACKED_SCHEMA)
        )

    def _by_block(self, *tables: DataFrame) -> GroupedData:
        return group_by_block(self.count, *tables)

    def _keep(self, packed: DataFrame) -> DataFrame:
        partitioned = packed.repartitionById(self.count, "block").sortWithinPartitions(
            "block"
        )
        # Spark only knows a cached table's partitioning once the cache is materialized.
        partitioned.persist(StorageLevel.MEMORY_AND_DISK_DESER).count()
        return partitioned

    def __enter__(self) -> "LinkBlocks":
        return self

    def __exit__(self, *_) -> None:
        self._links.unpersist()
        self._routes.unpersist()


def _build_link_tables(packed: pa.Table) -> pa.Table:
    """Sort a block's edges by source, build `senders`, and request the required nodes from each block via `wanted`."""
    block = Block(packed)
    local_tables = {"nodes": block.table("nodes")}
    requests = []
    sources = block.column("links", "source")
    origins = block.column("links", "origin")
    if len(sources):
        order = np.argsort(sources)
        order = order[
            np.argsort(
                origins.astype(np.min_scalar_type(origins.max()))[order], kind="stable"
            )
        ]
        links = block.table("links")
        sources = sources[order]
        targets = pc.index_in(links["target"], pa.array(block.ids))
        local_tables["links"] = (
            links.drop_columns(["source", "target", "origin"])
            .append_column("target", targets)
            .take(order)
        )
        starts = np.flatnonzero(np.append(True, sources[1:] != sources[:-1]))
        local_tables["senders"] = {
            "source": sources[starts],
            "links": np.diff(starts, append=len(sources)).astype(np.int32),
        }
        source_blocks, block_offsets = np.unique(
            origins[order[starts]], return_index=True
        )
        for source_block, ids in zip(
            source_blocks, np.split(sources[starts], block_offsets[1:]), strict=True
        ):
            requests.append((source_block, "wanted", block.number, {"source": ids}))
    return build_packed_rows(
        [(block.number, name, 0, table) for name, table in local_tables.items()]
        + requests
    )


def _build_routing_table(packed: pa.Table) -> pa.Table:
    """Return a block's nodes and, for each destination block, the indices of the nodes it requested."""
    block = Block(packed)
    routes = [
        (
            block.number,
            "route",
            target_block,
            {"node": pc.index_in(request["source"], pa.array(block.ids))},
        )
        for target_block, request in block.parts("wanted")
    ]
    return build_packed_rows(
        [(block.number, "nodes", 0, block.table("nodes")), *routes]
    )
