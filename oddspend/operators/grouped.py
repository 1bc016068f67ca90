"""Process keyed rows in Python tasks, with multiple groups per Arrow batch.

Half of all vendors have ten lines or fewer. `applyInArrow` opens an Arrow stream for every group, which
costs more than scoring such a vendor. These helpers share batches across the groups of a sorted partition.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from oddspend.operators.shards import Shards
from oddspend.session import can_broadcast

Batches = Iterator[pa.RecordBatch]

# Takes a batch of rows, a table of lookup entries, and each row's index into that table (-1 if unmatched).
# The rows are sorted by that index.
LookupBatchFn = Callable[[pa.RecordBatch, pa.Table, np.ndarray], pa.RecordBatch]


def colocate_by_key(rows: DataFrame, key: str, *salt: Column | str) -> DataFrame:
    """Repartition by key and salt, then sort each partition by key."""
    return rows.repartition(key, *salt).sortWithinPartitions(key)


def group_boundaries(keys: pa.Array | np.ndarray) -> np.ndarray:
    """Return the offsets of runs of equal, non-null keys. Run i spans `offsets[i]:offsets[i + 1]`."""
    change_indices = np.flatnonzero(pc.not_equal(keys[1:], keys[:-1])) + 1
    return np.concatenate([[0], change_indices, [len(keys)]])


def rebatch_by_group(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch the output of `colocate_by_key` so no group spans two batches. Each group must fit in one task."""
    buffered = []
    for batch in filter(len, batches):
        last_group_start = group_boundaries(batch[key])[-2]
        if last_group_start or (buffered and buffered[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def map_with_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    lookup_bytes: int,
    shards: Shards,
    work: LookupBatchFn,
    schema: StructType | str,
) -> DataFrame:
    """Apply `work` to batches of rows and their lookup entries. `lookup` must have at most one entry per key.

    A join would copy a wide entry, such as a model, into every row sent to Python. Instead, the lookup is
    broadcast if `lookup_bytes` is small enough, avoiding a shuffle. Otherwise it is shuffled with the rows.
    """
    (key,) = shards.keys

    def process_batch(batch: pa.RecordBatch, entries: pa.Table) -> pa.RecordBatch:
        entry_indices = pc.index_in(batch[key], entries[key]).fill_null(-1).to_numpy()
        order = entry_indices.argsort(kind="stable")
        return work(batch.take(order), entries, entry_indices[order])

    if can_broadcast(rows.sparkSession, lookup_bytes):
        broadcast_lookup = rows.sparkSession.sparkContext.broadcast(
            lookup.toArrow().combine_chunks()
        )
        return rows.mapInArrow(
            lambda batches: (
                process_batch(batch, broadcast_lookup.value) for batch in batches
            ),
            schema,
        )

    columns = rows.columns

    def process_partition(batches: Batches) -> Batches:
        last_entry = []
        for batch in batches:
            entries = pa.concat_arrays([*last_entry, batch["_entry"].drop_null()])
            last_entry = [entries[-1:]]
            if data_rows := batch.filter(batch["_entry"].is_null()).select(columns):
                yield process_batch(data_rows, pa.Table.from_struct_array(entries))

    lookup_structs = lookup.select(key, F.struct(*lookup.columns).alias("_entry"))
    return (
        shards.assign(rows)
        .unionByName(shards.replicate(lookup_structs), allowMissingColumns=True)
        .repartition(key, shards.name)
        .sortWithinPartitions(key, F.isnull("_entry"))
        .mapInArrow(process_partition, schema)
    )
