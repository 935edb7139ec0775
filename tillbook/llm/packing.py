"""Pack token ids into fixed-length rows and write them as binary shards for training.

Documents are split only if they exceed the row length, and their segments are bin-packed using
best-fit decreasing (Ding et al., "Fewer truncations improve language modeling", 2024). Each shard
is packed by one task and consists of two files:

- ``<name>.ids.npy``: the EOS-padded token id matrix, suitable for ``numpy.load(mmap_mode)``.
- ``<name>.index.npz``: row ``r`` contains the segments ``row_bounds[r]:row_bounds[r + 1]``. For
  each segment, ``position_resets`` is its start column, where position ids reset to 0,
  ``cumulative_lengths`` is its end column, ``doc_ids`` is its document id and ``doc_offsets`` is
  its token offset within that document.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from io import BytesIO
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    flatten,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillbook.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    flatten_bytes,
    positions_in_runs,
)
from tillbook.llm.frames import prepare_workers, with_computed_columns, workspace
from tillbook.llm.lattice import BATCH_BYTES, parse_model
from tillbook.llm.pieces import codec_of, broadcast_model
from tillbook.sources.folders import Folder

NULL_DOC_ID = np.iinfo(np.int64).min

_MANIFEST_COLUMNS = (
    "shard long, path string, n_rows long, n_documents long, n_tokens long"
)
_SEGMENT_COLUMNS = ("position_resets", "cumulative_lengths", "doc_ids", "doc_offsets")
_IDS_PER_BATCH = 2**20


class CapacityTree:
    """A segment tree over remaining capacities 0 to ``max_capacity``, with open rows at the leaves.

    Each node stores the maximum remaining capacity of any row in its subtree.
    """

    def __init__(self, max_capacity: int):
        self._leaves = 1 << max_capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._rows: dict[int, list[int]] = defaultdict(list)

    def add(self, row: int, capacity: int) -> None:
        """Insert a row with the given remaining capacity."""
        self._rows[capacity].append(row)
        self._refresh(capacity)

    def take(self, min_capacity: int) -> tuple[int, int] | None:
        """Remove the best-fit row and return ``(row, capacity)``, or None if no row fits."""
        if self._largest[1] < min_capacity:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < min_capacity)
        capacity = node - self._leaves
        row = self._rows[capacity].pop()
        self._refresh(capacity)
        return row, capacity

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        value = capacity if self._rows[capacity] else 0
        while node and self._largest[node] != value:
            self._largest[node] = value
            node, value = node // 2, max(value, self._largest[node ^ 1])


def best_fit_decreasing(
    lengths: np.ndarray, row_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each segment a row and start column. Equal lengths are placed in input order."""
    rows = np.empty(len(lengths), int)
    columns = np.empty(len(lengths), int)
    open_rows, num_rows = CapacityTree(row_length), 0
    order = np.argsort(-lengths, kind="stable")
    for segment, length in zip(order.tolist(), lengths[order].tolist()):
        row, capacity = open_rows.take(length) or (num_rows, row_length)
        num_rows += row == num_rows
        rows[segment], columns[segment] = row, row_length - capacity
        open_rows.add(row, capacity - length)
    return rows, columns


def write_packed(
    docs: DataFrame,
    output_dir: str,
    model_path: str | None = None,
    *,
    key: str = "doc_id",
    text: str = "text",
    row_length: int = 2048,
    shard_text_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Encode documents with SentencePiece and write shards to a new subfolder of ``output_dir``.

    Returns the manifest, which is also saved there: ``shard``, ``path`` (without file extensions),
    ``n_rows``, ``n_documents`` and ``n_tokens``. Token ids are uint16 if the vocabulary fits,
    otherwise uint32. Documents are hash-partitioned into shards, so the output is independent of
    input partitioning and task retries are idempotent. The subfolder is removed on failure.

    The model's EOS id is appended to every document; null or empty text encodes to EOS alone.
    Rows are not deduplicated, a null ``key`` is written as ``NULL_DOC_ID``, other columns are
    ignored, and empty input produces no shards.
    """
    spark = docs.sparkSession
    model_broadcast = broadcast_model(spark, model_path)
    model_proto = parse_model(model_broadcast.value)
    eos_id = model_proto.trainer_spec.eos_id
    id_dtype = "<u2" if len(model_proto.pieces) <= 2**16 else "<u4"
    if eos_id < 0 or row_length < 1:
        raise ValueError(
            "packing needs a model with an end id and a positive row length"
        )
    text_df = docs.select(col(key).cast("long").alias("id"), col(text).alias("text"))
    total_bytes = text_df.agg(
        zeroifnull(F.sum(octet_length("text"))) + count("*")
    ).first()[0]
    shard_col = pmod(xxhash64("id", "text"), lit(total_bytes // shard_text_bytes + 1))

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        offsets, ids = flatten_lists(codec_of(model_broadcast.value).encode(texts))
        ids = np.insert(ids.to_numpy().astype(id_dtype), offsets[1:], eos_id)
        return [
            to_binary_array((offsets + np.arange(len(offsets))) * ids.itemsize, ids)
        ]

    run_dir = Folder(spark, output_dir).make_child("packed")
    run_path = run_dir.qualified_path

    def write_shard(documents: pa.Table) -> pa.Table:
        shard_id = documents["shard"][0].as_py()
        matrix, index = _pack_documents(
            documents, np.dtype(id_dtype), row_length, eos_id
        )
        path = f"{run_path}/{shard_id:07}"
        _write_shard(path, matrix, index)
        num_tokens = int((index["cumulative_lengths"] - index["position_resets"]).sum())
        counts = {
            "n_rows": len(matrix),
            "n_documents": len(documents),
            "n_tokens": num_tokens,
        }
        return pa.Table.from_pylist([{"shard": shard_id, "path": path, **counts}])

    encoded_df = with_computed_columns(
        text_df, "text", "ids binary", encode_batch, BATCH_BYTES
    )
    manifest = (
        encoded_df.select(shard_col.alias("shard"), "id", "ids")
        .groupBy("shard")
        .applyInArrow(write_shard, _MANIFEST_COLUMNS)
    )
    try:
        with workspace(spark, "packing"):
            return run_dir.store(manifest, "manifest")
    except BaseException:
        run_dir.remove()
        raise


def read_packed(manifest: DataFrame) -> DataFrame:
    """Read the manifest's shards as ``shard``, ``row``, ``token_ids`` and the segment columns."""
    prepare_workers(manifest.sparkSession)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_shard(entry["shard"], entry["path"])

    segment_schema = ", ".join(f"{name} array<long>" for name in _SEGMENT_COLUMNS)
    shards = manifest.select("shard", "path").repartition(max(manifest.count(), 1))
    return shards.mapInArrow(
        read_shards, f"shard long, row long, token_ids array<int>, {segment_schema}"
    )


def position_ids(
    position_resets: Column | str, cumulative_lengths: Column | str
) -> Column:
    """Return each token's position within its segment of a packed row, excluding padding."""
    return flatten(
        zip_with(
            position_resets,
            cumulative_lengths,
            lambda start, end: sequence(lit(0), (end - start - 1).cast("int")),
        )
    )


def _pack_documents(
    documents: pa.Table, id_dtype: np.dtype, row_length: int, pad_id: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    documents = documents.sort_by([("id", "ascending"), ("ids", "ascending")])
    offsets, data = flatten_bytes(documents["ids"].combine_chunks())
    offsets = offsets // id_dtype.itemsize
    ids = data.view(id_dtype)
    doc_lengths = np.diff(offsets)
    doc_idx = np.arange(len(doc_lengths)).repeat(-(-doc_lengths // row_length))
    doc_offsets = positions_in_runs(doc_idx) * row_length
    segment_lengths = np.minimum(doc_lengths[doc_idx] - doc_offsets, row_length)
    rows, columns = best_fit_decreasing(segment_lengths, row_length)

    matrix = np.full((rows.max() + 1, row_length), pad_id, id_dtype)
    for row, column, start, length in zip(
        rows, columns, offsets[doc_idx] + doc_offsets, segment_lengths
    ):
        matrix[row, column : column + length] = ids[start : start + length]
    order = np.lexsort((columns, rows))
    doc_ids = documents["id"].fill_null(NULL_DOC_ID).to_numpy()[doc_idx]
    segment_fields = zip(
        _SEGMENT_COLUMNS, (columns, columns + segment_lengths, doc_ids, doc_offsets)
    )
    index = {name: values[order] for name, values in segment_fields}
    return matrix, {"row_bounds": lengths_to_offsets(np.bincount(rows)), **index}


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^file:", "", re.sub("^s3[an]:", "s3:", path)))


def _write_shard(path: str, matrix: np.ndarray, index: dict[str, np.ndarray]) -> None:
    """Write to temporary files, then rename them, as task attempts can fail or run concurrently."""
    fs, stem = _resolve_file_system(path)
    buffers = {"ids.npy": BytesIO(), "index.npz": BytesIO()}
    np.save(buffers["ids.npy"], matrix)
    np.savez_compressed(buffers["index.npz"], **index)
    for extension, buffer in buffers.items():
        temp_path = f"{stem}.{uuid4().hex}.draft"
        with fs.open_output_stream(temp_path) as stream:
            stream.write(buffer.getbuffer())
        fs.move(temp_path, f"{stem}.{extension}")


def _read_shard(shard_id: int, path: str) -> Iterator[pa.RecordBatch]:
    fs, stem = _resolve_file_system(path)
    with fs.open_input_stream(f"{stem}.ids.npy") as stream:
        matrix = np.load(BytesIO(stream.read()))
    with fs.open_input_stream(f"{stem}.index.npz") as stream:
        index = dict(np.load(BytesIO(stream.read())))
    row_length = matrix.shape[1]
    batch_size = _IDS_PER_BATCH // row_length + 1
    for start in range(0, len(matrix), batch_size):
        rows = np.arange(start, min(start + batch_size, len(matrix)))
        ids = to_list_array(
            np.arange(len(rows) + 1) * row_length, matrix[rows].astype("i4").ravel()
        )
        offsets = index["row_bounds"][start : rows[-1] + 2]
        segment_fields = {
            name: to_list_array(offsets, index[name]) for name in _SEGMENT_COLUMNS
        }
        yield pa.record_batch(
            {
                "shard": np.full(len(rows), shard_id),
                "row": rows,
                "token_ids": ids,
                **segment_fields,
            }
        )
