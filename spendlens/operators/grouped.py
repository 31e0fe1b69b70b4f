"""Per-group Python steps without per-group call overhead.

`applyInPandas` starts one Python call per group, which dominates when there
are many small groups (one per account). Here rows are hash-partitioned by
the group key and sorted within partitions; one `mapInPandas` pass per
partition reassembles each group from consecutive Arrow batches, calls the
function on it, and streams results out. Memory holds one group (or one
pack of groups) at a time.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def _groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Complete groups from batches sorted by `keys`; a group may span batches."""
    pending: list[pd.DataFrame] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        key_frame = batch[keys]
        change = (key_frame != key_frame.shift()).any(axis=1).to_numpy()
        change[0] = True
        starts = list(change.nonzero()[0]) + [len(batch)]
        for a, b in zip(starts[:-1], starts[1:]):
            part = batch.iloc[a:b]
            first = tuple(part.iloc[0][keys])
            if not (a == 0 and pending and last == first):
                if pending:
                    yield pd.concat(pending).reset_index(drop=True)
                pending = []
            pending.append(part)
            last = tuple(part.iloc[-1][keys])
    if pending:
        yield pd.concat(pending).reset_index(drop=True)


def _per_group(keys, fn, out_cols, flush_rows=20000):
    def run(batches):
        outputs, size = [], 0
        for group in _groups(batches, keys):
            res = fn(group)
            if res is not None and len(res):
                outputs.append(res[out_cols])
                size += len(res)
            if size >= flush_rows:
                yield pd.concat(outputs)
                outputs, size = [], 0
        if outputs:
            yield pd.concat(outputs)

    return run


def _task_count(df: DataFrame, partitions: int | None) -> int:
    # An explicit count: adaptive execution would otherwise merge a small input
    # (a few thousand compute-heavy groups) into one or two tasks.
    if partitions:
        return partitions
    # For the same reason it is not the number of shuffle partitions: Spark drops
    # a repartition that equals the one of a window before it.
    spark = df.sparkSession
    return int(spark.conf.get("spark.sql.shuffle.partitions")) + spark.sparkContext.defaultParallelism


def map_groups(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
               schema: StructType, order: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Apply `fn` to each group of rows sharing `keys` (rows sorted by `order`)."""
    parted = df.repartition(_task_count(df, partitions), *keys)
    ordered = parted.sortWithinPartitions(*keys, *order)
    return ordered.mapInPandas(_per_group(list(keys), fn, [f.name for f in schema.fields]), schema)


def _row_packs(batches: Iterator[pd.DataFrame], keys: list[str], pack_size: int,
               size_ratio: float) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Whole groups in packs, as their rows in one frame and each group's first row."""
    held = None
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if held is None or not len(held):
            continue
        change = np.ones(len(held), dtype=bool)
        change[1:] = False
        for key in keys:
            values = held[key].to_numpy()
            change[1:] |= values[1:] != values[:-1]
        starts = np.append(np.flatnonzero(change), len(held))
        sizes = np.diff(starts)
        whole = len(sizes) if batch is None else len(sizes) - 1  # the last group may go on in the next batch
        a = 0
        while a < whole:
            # Groups arrive smallest first; a much larger group starts a new pack
            # so that small groups do not wait for its extra steps.
            b = min(a + pack_size, a + int(np.searchsorted(sizes[a:whole] > size_ratio * sizes[a], True)))
            if b == whole and b - a < pack_size and batch is not None:
                break
            yield held.iloc[starts[a]:starts[b]].reset_index(drop=True), starts[a:b] - starts[a]
            a = b
        held = held.iloc[starts[a]:]


def map_row_packs(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame, np.ndarray], pa.RecordBatch | pd.DataFrame],
                  schema: StructType, size_col: str, order: Sequence[str] = (), pack_size: int = 256,
                  partitions: int | None = None, size_ratio: float = 2.0, arrow: bool = False) -> DataFrame:
    """Like `map_groups` for a great many small groups: `fn` receives up to `pack_size`
    groups of similar size (rows are sorted by `size_col` first) as one frame with the
    first row of each group, so that no step is taken group by group.
    It returns a frame or, with `arrow`, an Arrow batch, which suits nested values."""
    def run(batches):
        frames = (b.to_pandas() for b in batches) if arrow else batches
        for rows, starts in _row_packs(frames, list(keys), pack_size, size_ratio):
            yield fn(rows, starts)

    ordered = df.repartition(_task_count(df, partitions), *keys).sortWithinPartitions(size_col, *keys, *order)
    return ordered.mapInArrow(run, schema) if arrow else ordered.mapInPandas(run, schema)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` once for several readers: to the session's checkpoint folder
    (cutting lineage, so it survives the loss of an executor), or into the
    cache when the session names no checkpoint folder."""
    from pyspark import StorageLevel

    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint()
    return df.persist(StorageLevel.MEMORY_AND_DISK)
