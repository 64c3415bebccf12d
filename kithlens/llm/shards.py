"""Binary training shards: token ids packed into matrices by best-fit decreasing.

A shard consists of two numpy files. `<name>.ids.npy` is the matrix, one sequence per row, which a
trainer can memory-map. `<name>.index.npz` describes its segments (pieces of documents)
in row-major order:

- `cu_seqlens`: the cumulative segment lengths, starting at 0 and excluding padding;
- `position_resets`: each segment's offset in the flattened matrix, where position ids restart at 0;
- `doc_ids`, `has_doc_id`, `doc_starts`: each segment's source document and token offset within it.

The Parquet table `manifest` lists the shards. Each task attempt writes under a unique name, which
enters the manifest only when Spark commits, so a lost executor cannot corrupt the output.
"""

import io
import math
import os
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlens.functions.draws import random_int
from kithlens.llm.corpus import salt_skewed_keys
from kithlens.llm.packing import TournamentTree
from kithlens.llm.tokens import Encoder, token_pieces
from kithlens.llm.words import as_lists, offsets
from kithlens.session import shuffle_partitions
from kithlens.sources.tables import save_table
from kithlens.storage.folders import raise_if_exists

# Target amount of source text per shard, which bounds a task's memory.
SHARD_TEXT_BYTES = 8 * 2**20

MANIFEST_SCHEMA = (
    "shard bigint, name string, sequences bigint, segments bigint, tokens bigint"
)
SEQUENCES_SCHEMA = (
    "shard bigint, row bigint, n_tokens bigint, input_ids binary, cu_seqlens array<bigint>, "
    "position_resets array<bigint>, doc_ids array<bigint>, doc_starts array<bigint>"
)

# Fixed overhead per document, so that empty texts also count toward the shard size.
_DOCUMENT_BYTES = 64


class Shard(NamedTuple):
    """A matrix of token ids and the arrays that describe its segments."""

    ids: np.ndarray
    cu_seqlens: np.ndarray
    position_resets: np.ndarray
    doc_ids: np.ndarray
    has_doc_id: np.ndarray
    doc_starts: np.ndarray

    @classmethod
    def load(cls, folder: str, name: str) -> "Shard":
        """Read the named shard from `folder`."""
        fs, path = _resolve_filesystem(folder)
        with fs.open_input_file(f"{path}/{name}.ids.npy") as ids_file:
            with fs.open_input_file(f"{path}/{name}.index.npz") as index_file:
                return cls(
                    np.load(io.BytesIO(ids_file.read())),
                    **np.load(io.BytesIO(index_file.read())),
                )

    def save(self, folder: str, name: str) -> None:
        """Write the shard's two files."""
        fs, path = _resolve_filesystem(folder)
        fs.create_dir(path)
        arrays = self._asdict()
        ids_buffer = io.BytesIO()
        index_buffer = io.BytesIO()
        np.save(ids_buffer, arrays.pop("ids"))
        np.savez(index_buffer, **arrays)
        for suffix, content in (("ids.npy", ids_buffer), ("index.npz", index_buffer)):
            with fs.open_output_stream(f"{path}/{name}.{suffix}") as stream:
                stream.write(content.getbuffer())

    def position_ids(self) -> np.ndarray:
        """Return each token's position within its segment, in the shape of the matrix; padding gets 0."""
        lengths = np.diff(self.cu_seqlens)
        segment_positions = np.arange(self.cu_seqlens[-1]) - np.repeat(
            self.cu_seqlens[:-1], lengths
        )
        positions = np.zeros(self.ids.size, np.int32)
        positions[np.repeat(self.position_resets, lengths) + segment_positions] = (
            segment_positions
        )
        return positions.reshape(self.ids.shape)


def best_fit(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item in turn to the fullest bin it fits in, and return the bin and offset of each.

    The segment tree has a leaf for every amount of free space, holding that amount if some bin has it
    and 0 otherwise. Its depth therefore depends only on the capacity, not on the number of bins.
    """
    free_space_tree = TournamentTree(capacity + 1, 0)
    free_space_tree[capacity] = capacity
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity)]
    bins, starts = np.zeros((2, len(lengths)), np.int64)
    num_bins = 0
    for item, length in enumerate(lengths):
        free_space = free_space_tree.first_at_least(length)
        if free_space == capacity:
            bin_id, num_bins = num_bins, num_bins + 1
        else:
            bin_id = bins_by_free_space[free_space].pop()
            free_space_tree[free_space] = (
                free_space if bins_by_free_space[free_space] else 0
            )
        bins[item], starts[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_tree[free_space - length] = free_space - length
    return bins, starts


def write_shards(
    documents: DataFrame,
    folder: str,
    encoder: Encoder,
    capacity: int = 4096,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Encode and pack all `documents` into a new `folder` that the executors share, and return the manifest.

    A document longer than `capacity` is split without losing tokens, and its pieces are assigned to
    random shards like any others. Rows are padded with the encoder's end id. A null or empty text is
    encoded as that id alone, and a null doc_id is flagged in `has_doc_id`. Duplicate rows are all written,
    with skewed keys salted to spread them over the shards. Pieces of equal length are ordered by doc_id
    and start. An empty input produces no shards. Other columns are ignored.
    """
    raise_if_exists(documents.sparkSession, folder)
    folder = _absolute_path(folder)
    doc_bytes = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + _DOCUMENT_BYTES
    )
    num_shards = math.ceil(
        (documents.agg(F.sum(doc_bytes)).first()[0] or 1) / shard_text_bytes
    )
    pad_id = np.array(encoder.end_id, encoder.dtype)

    def write_shard(pieces: pa.Table) -> pa.Table:
        shard_id = pieces["shard"][0].as_py()
        shard = _pack_shard(pieces, capacity, pad_id)
        name = f"shard-{shard_id:08d}-{uuid.uuid4().hex}"
        shard.save(folder, name)
        counts = {
            "sequences": len(shard.ids),
            "segments": len(pieces),
            "tokens": int(shard.cu_seqlens[-1]),
        }
        return pa.Table.from_pylist([{"shard": shard_id, "name": name, **counts}])

    salted = salt_skewed_keys(
        documents.select(F.col("doc_id").cast("bigint"), "text"), ["doc_id"]
    )
    pieces = token_pieces(
        salted.select("row.*", "salt"), encoder, capacity, carried=["salt"]
    )
    random_shard = random_int(
        num_shards, seed, "shard", "doc_id", "start", "ids", "salt"
    )
    sharded = pieces.withColumn("shard", random_shard).drop("doc_tokens", "salt")
    return save_table(
        sharded.groupBy("shard").applyInArrow(write_shard, MANIFEST_SCHEMA),
        f"{folder}/manifest",
    )


def read_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows of all shards in `folder` as `SEQUENCES_SCHEMA`, with lengths and resets relative to each row."""
    folder = _absolute_path(folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield _shard_to_record_batch(
                    entry["shard"], Shard.load(folder, entry["name"])
                )

    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return manifest.repartition(shuffle_partitions(spark), "shard").mapInArrow(
        read_shards, SEQUENCES_SCHEMA
    )


def _pack_shard(pieces: pa.Table, capacity: int, pad_id: np.ndarray) -> Shard:
    pieces = pieces.sort_by(
        [
            ("length", "descending"),
            *[(name, "ascending") for name in ("doc_id", "start", "ids")],
        ]
    )
    lengths = pieces["length"].to_numpy()
    rows, columns = best_fit(lengths.tolist(), capacity)
    matrix = np.full((rows.max() + 1, capacity), pad_id)
    for row, column, length, ids in zip(
        rows, columns, lengths, pieces["ids"], strict=True
    ):
        matrix[row, column : column + length] = np.frombuffer(
            ids.as_buffer(), pad_id.dtype
        )
    resets = rows * capacity + columns
    order = np.argsort(resets)
    metadata = (
        pieces["doc_id"].fill_null(0),
        pieces["doc_id"].is_valid(),
        pieces["start"],
    )
    return Shard(
        matrix,
        offsets(lengths[order]),
        resets[order],
        *[values.to_numpy()[order] for values in metadata],
    )


def _shard_to_record_batch(shard_id: int, shard: Shard) -> pa.RecordBatch:
    num_rows, capacity = shard.ids.shape
    bounds = np.searchsorted(shard.position_resets, np.arange(num_rows + 1) * capacity)
    resets = shard.position_resets % capacity
    token_counts = np.diff(shard.cu_seqlens[bounds])
    return pa.record_batch(
        {
            "shard": np.full(num_rows, shard_id),
            "row": np.arange(num_rows),
            "n_tokens": token_counts,
            "input_ids": [row.tobytes() for row in shard.ids],
            "cu_seqlens": as_lists(
                np.insert(resets, bounds[1:], token_counts),
                bounds + np.arange(num_rows + 1),
            ),
            "position_resets": as_lists(resets, bounds),
            "doc_ids": as_lists(
                pa.array(shard.doc_ids, mask=~shard.has_doc_id), bounds
            ),
            "doc_starts": as_lists(shard.doc_starts, bounds),
        }
    )


def _absolute_path(folder: str) -> str:
    """Return a URI unchanged, or make a plain path absolute so it is independent of executor working directories."""
    return folder if ":/" in folder else os.path.abspath(folder)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(_absolute_path(folder))
