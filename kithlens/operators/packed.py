"""A *packed* shuffle format in which each row holds one block's part of a named table, or a named metric.

For rows of only a few ids, Spark's per-row copy, sort and conversion overhead far outweighs the data.
Packing stores them as compressed Arrow columns, which a task reads as arrays.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from kithlens.functions.draws import hash_ids
from kithlens.operators.joins import union_all

PACKED_SCHEMA = "block int, name string, origin int, data binary, figure double"

# A task buffers about this many bytes before splitting them by block, to avoid many small parts.
PACK_BYTES = 48 * 2**20

ColumnArrays = Mapping[str, np.ndarray]


class BlockData:
    """The contents of the packed tables for a single block."""

    def __init__(self, *packed: pa.Table | pa.RecordBatch):
        self._parts, self._tables = defaultdict(list), {}
        for batch in packed:
            for block_id, name, origin, data in zip(
                batch["block"], batch["name"], batch["origin"], batch["data"]
            ):
                self.number = block_id.as_py()
                self._parts[name.as_py()].append((origin.as_py(), data))

    def parts(self, name: str) -> list[tuple[int, pa.Table]]:
        """Return a table's (origin, part) pairs, sorted by origin block."""
        sorted_parts = sorted(self._parts[name], key=lambda part: part[0])
        return [
            (origin, pa.ipc.open_stream(data.as_buffer()).read_all())
            for origin, data in sorted_parts
        ]

    def table(self, name: str) -> pa.Table:
        """Concatenate a table's parts. Per-node tables are ordered by id, even if they have no `id` column."""
        if name not in self._tables:
            combined = pa.concat_tables(
                [part for _, part in self.parts(name)]
            ).combine_chunks()
            self._tables[name] = (
                combined.take(np.argsort(combined["id"].to_numpy()))
                if "id" in combined.column_names
                else combined
            )
        return self._tables[name]

    def column(self, table: str, name: str) -> np.ndarray:
        """Return a column of `table`, or an empty array if this block has no data for the table."""
        return (
            self.table(table)[name].to_numpy()
            if self._parts[table]
            else np.zeros(0, np.int64)
        )


def block_id_column(key: str, num_blocks: int | Column) -> Column:
    """Hash the id column `key` to a block id from 0 to `num_blocks` - 1."""
    return F.pmod(F.xxhash64(F.col(key).cast("bigint")), F.lit(num_blocks)).cast("int")


def compute_block_ids(ids: np.ndarray, num_blocks: int | np.ndarray) -> np.ndarray:
    """Compute block ids inside a task. This is the NumPy equivalent of `block_id_column`."""
    return hash_ids(ids).view(np.int64) % num_blocks


def group_indices_by_block(block_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct block id with the indices where it occurs, in ascending order."""
    order = np.argsort(downcast_integers(block_ids), kind="stable")
    counts = np.bincount(block_ids)
    ends = counts.cumsum()
    return (
        (block_id, order[ends[block_id] - counts[block_id] : ends[block_id]])
        for block_id in np.flatnonzero(counts).tolist()
    )


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the narrowest dtype that fits them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def pack(df: DataFrame, name: str, block_id: Column) -> DataFrame:
    """Pack `df` as the table `name`, assigning each row to the block given by `block_id`."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buffered in _buffer_batches(batches):
            table = pa.Table.from_batches(buffered).combine_chunks()
            block_groups, table = group_indices_by_block(
                table["block"].to_numpy()
            ), table.drop_columns("block")
            yield from build_packed_rows(
                (target_block, name, 0, table.take(indices))
                for target_block, indices in block_groups
            ).to_batches()

    return df.withColumn("block", block_id).mapInArrow(pack_batches, PACKED_SCHEMA)


def group_by_block(num_partitions: int, *tables: DataFrame) -> GroupedData:
    """Union the packed `tables` and group them by block, distributing blocks evenly across partitions."""
    return union_all(tables).repartitionById(num_partitions, "block").groupBy("block")


def filter_packed_tables(packed: DataFrame, *names: str) -> DataFrame:
    """Keep only the packed tables listed in `names`."""
    return packed.filter(F.col("name").isin(*names))


def block_metric(name: str) -> Column:
    """Return the per-block metric `name` as a column to aggregate over packed rows."""
    return F.when(F.col("name") == name, F.col("figure"))


def unpack(packed: DataFrame, name: str, schema: str) -> DataFrame:
    """Deserialize the packed table `name` into regular rows."""

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["data"]:
                yield from pa.ipc.open_stream(data.as_buffer())

    return (
        filter_packed_tables(packed, name)
        .select("data")
        .mapInArrow(unpack_batches, schema)
    )


def build_packed_rows(
    entries: Iterable[tuple[int, str, int, pa.Table | ColumnArrays | float]],
) -> pa.Table:
    """Serialize (block, name, origin, content) entries into packed rows."""
    column_types = {
        "block": "int32",
        "name": "string",
        "origin": "int32",
        "data": "binary",
        "figure": "double",
    }
    rows = []
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for *header, content in entries:
        if isinstance(content, float):
            rows.append((*header, None, content))
            continue
        table = pa.table(content)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
            writer.write_table(table)
        rows.append((*header, sink.getvalue().to_pybytes(), None))
    return pa.Table.from_pylist(
        [dict(zip(column_types, row, strict=True)) for row in rows],
        pa.schema(column_types),
    )


def pack_arrays(**arrays: np.ndarray) -> dict[str, pa.Array]:
    """Pack arrays of different lengths into the list columns of a single-row table."""
    return {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }


def unbundle(table: pa.Table) -> dict[str, np.ndarray]:
    """Extract the arrays packed by `pack_arrays`."""
    return {
        name: column.chunk(0).values.to_numpy()
        for name, column in zip(table.column_names, table.columns)
    }


def delta_encode(values: np.ndarray) -> dict[str, np.ndarray]:
    """Delta-encode mostly ascending integers for `pack_arrays`, split into byte planes for better compression."""
    delta_bytes = (
        np.diff(values, prepend=values.dtype.type(0))
        .view(np.uint8)
        .reshape(len(values), -1)
    )
    return {
        f"gaps_{byte_idx}": plane for byte_idx, plane in enumerate(delta_bytes.T.copy())
    }


def delta_decode(arrays: ColumnArrays) -> np.ndarray:
    """Decode signed integers from the `delta_encode` byte planes in `arrays`."""
    planes = [plane for name, plane in arrays.items() if name.startswith("gaps_")]
    deltas = np.column_stack(planes).view(f"i{len(planes)}").ravel()
    return deltas.cumsum(dtype=deltas.dtype)


def _buffer_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= PACK_BYTES:
            yield buffered
            buffered, buffered_bytes = [], 0
    if buffered:
        yield buffered
