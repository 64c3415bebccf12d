"""Aggregate wide numeric vectors over each user's closed neighbourhood (the user and their friends).

Users are hash-partitioned. Sending a vector to every partition that contains a friend would shuffle
nearly one vector per edge, so vectors are aggregated in *tiles* instead. A tile holds the totals of
one band of columns for a group of many partitions, and consumes the vectors and edges of one
partition at a time. Each vector is therefore shuffled once per group, and no task holds more than
one partition and one tile's totals.
"""

import math
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens.operators.packed import (
    PACKED_SCHEMA,
    ColumnArrays,
    BlockData,
    block_id_column,
    compute_block_ids,
    pack_arrays,
    group_by_block,
    group_indices_by_block,
    block_metric,
    filter_packed_tables,
    downcast_integers,
    pack,
    build_packed_rows,
    unbundle,
)
from kithlens.session import estimate_num_partitions
from kithlens.storage.scratch import ScratchTable

# Approximate upper limits on the edges and users per partition.
PART_LINKS = 1_000_000
USERS_PER_PARTITION = 100_000

# Each group replicates the vectors and each band replicates the edges, so use few tiles unless they grow too large.
DEFAULT_TILES = 8
MAX_BANDS = 4
MAX_TILE_BYTES = 384 * 2**20

# Totals are updated in batches. A target that receives more than `_LONG_RUN_THRESHOLD` rows from one
# partition is reduced separately.
_MERGE_BATCH_SIZE = 4096
_LONG_RUN_THRESHOLD = 32


class AdjacencyPartition(BlockData):
    """A partition of users sorted by id, with their closed neighbourhoods stored as flattened adjacency lists."""

    @property
    def ids(self) -> np.ndarray:
        """The sorted user ids."""
        return self.column("people", "id")

    @property
    def friends(self) -> np.ndarray:
        """The degree of each user."""
        return self.column("people", "friends")

    @property
    def owners(self) -> np.ndarray:
        """For each adjacency entry, the index in `ids` of the user whose list contains it."""
        return np.repeat(np.arange(len(self.ids)), self.friends + 1)

    @property
    def members(self) -> np.ndarray:
        """For each adjacency entry, the member's id. Requires the `members` table."""
        return self.column("members", "member")

    @property
    def member_friends(self) -> np.ndarray:
        """For each adjacency entry, the member's degree. Requires the `member_friends` table."""
        return self.column("member_friends", "friends").astype(np.int64)

    @property
    def member_numbers(self) -> np.ndarray:
        """For each adjacency entry, the member's global index: local index * partition count + partition id."""
        return self.column("numbers", "number").astype(np.int64)

    @property
    def pooled(self) -> np.ndarray:
        """Each user's aggregated vector from `PartitionedAdjacency.pool`."""
        bands = [unbundle(band) for _, band in self.parts("pooled")]
        return np.hstack(
            [band["totals"].reshape(band["shape"])[: len(self.ids)] for band in bands]
        )


class PartitionedAdjacency:
    """Partitioned adjacency lists built from a materialized (id, friend) table with each edge in both directions."""

    def __init__(self, links: DataFrame):
        num_links, num_users = links.agg(
            F.count("*"), F.approx_count_distinct("id")
        ).first()
        parts = self._parts = max(
            estimate_num_partitions(links.sparkSession, num_links, PART_LINKS),
            math.ceil(num_users / USERS_PER_PARTITION),
        )
        links = links.selectExpr("bigint(id) AS member", "bigint(friend) AS owner")
        by_member = group_by_block(
            parts, pack(links, "links", block_id_column("member", parts))
        )
        neighbour_metadata = by_member.applyInArrow(
            lambda rows: _build_neighbour_metadata(BlockData(rows), parts),
            PACKED_SCHEMA,
        )
        table = ScratchTable(links.sparkSession)
        adjacency = group_by_block(parts, neighbour_metadata).applyInArrow(
            _build_partition, PACKED_SCHEMA
        )
        self._stored = table.store(adjacency, largest=F.max(block_metric("size")))
        self._part_size = int(table.metrics["largest"] or 0)

    def tables(self, *names: str) -> DataFrame:
        """Return the named packed tables, such as `members` or `member_friends`, for steps that require them."""
        return filter_packed_tables(self._stored, *names)

    def rows(
        self,
        transform: Callable[[AdjacencyPartition], ColumnArrays],
        schema: str,
        *tables: DataFrame,
    ) -> DataFrame:
        """Apply `transform` to each partition and its slice of the packed `tables`, and return the resulting rows."""
        grouped = group_by_block(self._parts, self.tables("people"), *tables)
        return grouped.applyInArrow(
            lambda packed: pa.table(transform(AdjacencyPartition(packed))), schema
        )

    def exchange(
        self,
        send: Callable[[AdjacencyPartition, int], Iterator[tuple[int, ColumnArrays]]],
        receive: Callable[
            [AdjacencyPartition, Iterator[pa.Table]], Iterator[ColumnArrays]
        ],
        schema: str,
        *tables: DataFrame,
    ) -> DataFrame:
        """Exchange messages between partitions and return the rows produced by `receive`.

        `send` takes a partition with its slice of `tables` and the partition count, and yields
        (destination partition, message). `receive` takes a partition and a stream of its incoming messages.
        """
        parts = self._parts
        base_tables = self.tables("people", "numbers")

        def send_messages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for partition_id, message in send(AdjacencyPartition(*batches), parts):
                yield from build_packed_rows(
                    [(partition_id, "letter", 0, message)]
                ).to_batches()

        def receive_messages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                batch.slice(offset, 1)
                for batch in batches
                for offset in range(len(batch))
            )
            for is_message, row_group in groupby(
                rows, lambda row: row["name"][0].as_py() == "letter"
            ):
                if not is_message:
                    partition = AdjacencyPartition(*row_group)
                    continue
                messages = (
                    pa.ipc.open_stream(row["data"][0].as_buffer()).read_all()
                    for row in row_group
                )
                yield from map(pa.record_batch, receive(partition, messages))

        outgoing = group_by_block(parts, base_tables, *tables).applyInArrow(
            send_messages, PACKED_SCHEMA
        )
        shuffled = (
            base_tables.union(outgoing)
            .repartitionById(parts, "block")
            .sortWithinPartitions(F.col("name") == "letter")
        )
        return shuffled.mapInArrow(receive_messages, schema)

    def pool(
        self,
        rows: Callable[[AdjacencyPartition], np.ndarray],
        row_bytes: int,
        merge: np.ufunc,
        *tables: DataFrame,
    ) -> DataFrame:
        """Return the packed table `pooled`: each neighbourhood's `rows` reduced with `merge`, starting from zeros."""
        parts = self._parts
        partition_size = self._part_size
        num_tiles = max(
            min(parts, DEFAULT_TILES),
            math.ceil(parts * partition_size * row_bytes / MAX_TILE_BYTES),
        )
        num_groups = min(parts, math.ceil(num_tiles / MAX_BANDS))
        num_bands = min(MAX_BANDS, math.ceil(num_tiles / num_groups))

        def build_tile_inputs(partition: AdjacencyPartition) -> Iterator[tuple]:
            values, owners = rows(partition), partition.owners
            local_indices, partition_ids = np.divmod(partition.member_numbers, parts)
            for group, indices in group_indices_by_block(partition_ids % num_groups):
                targets = (
                    partition_ids[indices] // num_groups * partition_size
                    + local_indices[indices]
                )
                senders, sources = np.unique(owners[indices], return_inverse=True)
                order = np.argsort(targets)
                links = {
                    "gaps": downcast_integers(np.diff(targets[order], prepend=0)),
                    "sources": downcast_integers(sources[order]),
                }
                for band, columns in enumerate(
                    np.array_split(values[senders], num_bands, axis=1)
                ):
                    payload = pack_arrays(
                        rows=columns.ravel(), shape=np.array(columns.shape), **links
                    )
                    yield group * num_bands + band, "rows", partition.number, payload

        def aggregate_tile(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals, origins = None, []
            for batch in batches:
                for tile, origin, data in zip(
                    batch["block"].to_pylist(),
                    batch["origin"].to_pylist(),
                    batch["data"],
                ):
                    payload = unbundle(pa.ipc.open_stream(data.as_buffer()).read_all())
                    values, (group, band) = payload["rows"].reshape(
                        payload["shape"]
                    ), divmod(tile, num_bands)
                    if totals is None:
                        totals = np.zeros(
                            (
                                math.ceil(parts / num_groups) * partition_size,
                                values.shape[1],
                            ),
                            values.dtype,
                        )
                    _merge_into(
                        totals,
                        payload["gaps"].cumsum(dtype=np.int64),
                        values,
                        payload["sources"],
                        merge,
                    )
                    origins.append(origin)
            # Each user is in their own neighbourhood, so every partition in the group appears in `origins`.
            for partition_id in (
                origin for origin in origins if origin % num_groups == group
            ):
                partition_totals = totals[
                    partition_id // num_groups * partition_size :
                ][:partition_size]
                payload = pack_arrays(
                    totals=partition_totals.ravel(),
                    shape=np.array(partition_totals.shape),
                )
                yield from build_packed_rows(
                    [(partition_id, "pooled", band, payload)]
                ).to_batches()

        grouped = group_by_block(parts, self.tables("people", "numbers"), *tables)
        tile_inputs = grouped.applyInArrow(
            lambda packed: build_packed_rows(
                build_tile_inputs(AdjacencyPartition(packed))
            ),
            PACKED_SCHEMA,
        )
        return tile_inputs.repartitionById(num_groups * num_bands, "block").mapInArrow(
            aggregate_tile, PACKED_SCHEMA
        )


def _build_neighbour_metadata(partition: BlockData, parts: int) -> pa.Table:
    """Add self-loops, attach each member's degree and global index, and route each entry to its owner's partition."""
    ids, local_indices, degrees = np.unique(
        partition.column("links", "member"), return_inverse=True, return_counts=True
    )
    owners, local_indices = np.append(
        partition.column("links", "owner"), ids
    ), np.append(local_indices, np.arange(len(ids)))
    order = np.argsort(local_indices)
    owners, local_indices = owners[order], local_indices[order]
    global_indices = local_indices * parts + partition.number
    rows = pa.table(
        {
            "owner": owners,
            "member": ids[local_indices],
            "friends": degrees[local_indices],
            "number": global_indices,
        }
    )
    return build_packed_rows(
        (partition_id, "links", partition.number, rows.take(indices))
        for partition_id, indices in group_indices_by_block(
            compute_block_ids(owners, parts)
        )
    )


def _build_partition(packed: pa.Table) -> pa.Table:
    """Build the packed tables of an `AdjacencyPartition`, with its user count as the `size` metric."""
    partition = BlockData(packed)
    order = np.argsort(partition.column("links", "owner"), kind="stable")
    ids, sizes = np.unique(partition.column("links", "owner"), return_counts=True)
    tables = {
        "people": {"id": ids, "friends": sizes - 1},
        "members": {"member": partition.column("links", "member")[order]},
        "member_friends": {
            "friends": downcast_integers(partition.column("links", "friends")[order])
        },
        "numbers": {
            "number": downcast_integers(partition.column("links", "number")[order])
        },
        "size": float(len(ids)),
    }
    return build_packed_rows(
        (partition.number, name, 0, content) for name, content in tables.items()
    )


def _merge_into(
    totals: np.ndarray,
    targets: np.ndarray,
    rows: np.ndarray,
    sources: np.ndarray,
    merge: np.ufunc,
) -> None:
    """Merge each edge's source row into its target's total, in place. `targets` must be sorted."""
    starts = np.flatnonzero(np.diff(targets, prepend=-1))
    ends = np.append(starts[1:], len(targets))
    is_long_run = ends - starts > _LONG_RUN_THRESHOLD
    for start, end in zip(starts[is_long_run], ends[is_long_run]):
        totals[targets[start]] = merge(
            totals[targets[start]], merge.reduce(rows[sources[start:end]])
        )
    starts = starts[~is_long_run]
    ends = ends[~is_long_run]
    for offset in range(0, len(starts), _MERGE_BATCH_SIZE):
        indices = starts[offset : offset + _MERGE_BATCH_SIZE]
        end = ends[offset : offset + _MERGE_BATCH_SIZE]
        while len(indices):
            totals[targets[indices]] = merge(
                totals.take(targets[indices], axis=0),
                rows.take(sources[indices], axis=0),
            )
            has_next = indices + 1 < end
            indices = indices[has_next] + 1
            end = end[has_next]
