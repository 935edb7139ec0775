"""Routing of graph node rows to the work blocks that request them.

Requesters (the ``owner`` column) are hash-partitioned into blocks. Each node row is joined once with
its list of requesters, then replicated once per destination block. Rows that a task sends to the
same block are batched into a single row, a *message*, with its payload in the ``parcel`` column.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, floor, lit, pmod

from tillbook.llm.arrays import (
    to_list_array,
    flatten_lists,
    parent_indices,
    run_start_mask,
)

# A multiplicative hash that Spark and numpy can both compute in 64 bits.
_MODULUS, _MULTIPLIER = 2**31 - 1, 1_583_458_089

# To limit skew, a hot node's owners are split into lists covering at most this many blocks each.
_BLOCKS_PER_LIST = 256
_BYTES_PER_BATCH = 8 * 2**20


def block_column(id_col: str, num_blocks: int) -> Column:
    """Return a ``block`` column that hash-partitions the ids in ``id_col``."""
    return (pmod(id_col, lit(_MODULUS)) * _MULTIPLIER % _MODULUS % num_blocks).alias(
        "block"
    )


def compute_block_ids(ids: np.ndarray, num_blocks: int) -> np.ndarray:
    """Compute the same block ids as ``block_column`` in numpy, for use inside a task."""
    return ids % _MODULUS * _MULTIPLIER % _MODULUS % num_blocks


def message_schema(row_type: str) -> str:
    """Return the DDL schema for messages whose payload rows have the given struct type."""
    return f"block long, parcel array<{row_type}>"


def route_nodes(
    requests: DataFrame, nodes: DataFrame, num_blocks: int, **owner_cols: Column
) -> DataFrame:
    """Build per-block messages of the ``nodes`` named in ``requests`` (``node``, ``owner``).

    Each expression in ``owner_cols`` evaluates to the owner or null. It is collected into an array
    column of the same name, listing those owners in the destination block.
    """
    salt = floor(block_column("owner", num_blocks) / _BLOCKS_PER_LIST).alias("stretch")
    owner_lists = [
        collect_list(owner).alias(name) for name, owner in owner_cols.items()
    ]
    joined = (
        requests.groupBy("node", salt)
        .agg(*owner_lists)
        .drop("stretch")
        .join(nodes, "node")
    )
    owner_col_names = list(owner_cols)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _replicate_to_blocks(batch, owner_col_names, num_blocks)

    return joined.mapInArrow(
        route_batches, message_schema(joined.schema.simpleString())
    )


def pack_messages(
    block_ids: np.ndarray, columns: Mapping[str, pa.Array]
) -> pa.RecordBatch:
    """Pack rows into one message per block. The rows must already be sorted by block."""
    starts = np.flatnonzero(run_start_mask(block_ids))
    rows = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    payloads = to_list_array(np.append(starts, len(block_ids)), rows)
    return pa.record_batch({"block": block_ids[starts], "parcel": payloads})


def unpack_messages(messages: pa.Table) -> pa.Table:
    """Flatten message payloads into a table sorted by ``node``."""
    return pa.Table.from_struct_array(flatten_lists(messages["parcel"])[1]).sort_by(
        "node"
    )


def _replicate_to_blocks(
    batch: pa.RecordBatch, owner_col_names: Sequence[str], num_blocks: int
) -> Iterator[pa.RecordBatch]:
    keyed_owners = {}
    for name in owner_col_names:
        offsets, owners = flatten_lists(batch[name])
        keys = compute_block_ids(owners.to_numpy(), num_blocks) * len(
            batch
        ) + parent_indices(offsets)
        order = np.argsort(keys)
        keyed_owners[name] = keys[order], owners.take(order)
    replica_keys = np.sort(np.concatenate([keys for keys, _ in keyed_owners.values()]))
    replica_keys = replica_keys[run_start_mask(replica_keys)]
    owner_lists = {
        name: to_list_array(
            np.append(np.searchsorted(keys, replica_keys), len(keys)), owners
        )
        for name, (keys, owners) in keyed_owners.items()
    }
    rows_per_batch = _BYTES_PER_BATCH * len(batch) // batch.nbytes + 1
    for start in range(0, len(replica_keys), rows_per_batch):
        chunk = slice(start, start + rows_per_batch)
        block_ids, row_indices = np.divmod(replica_keys[chunk], len(batch))
        columns = {
            name: (
                owner_lists[name][chunk]
                if name in owner_lists
                else batch[name].take(row_indices)
            )
            for name in batch.column_names
        }
        yield pack_messages(block_ids, columns)
