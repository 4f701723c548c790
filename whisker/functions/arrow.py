"""Helpers for Arrow-batch kernels run by mapInArrow / applyInArrow."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Upper bound on the bytes a kernel buffers before yielding a record batch,
# so a partition of large images never builds one huge batch in memory.
MAX_BATCH_BYTES = 8 * 1024 * 1024
# Rows that iter_rows turns into Python objects at once; images are copied then.
ROWS_AT_ONCE = 16


def emit_bounded(rows: Iterable[dict], schema: pa.Schema, size_of,
                 max_bytes: int = MAX_BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Group row dicts into record batches of at most about `max_bytes`."""
    buf: list[dict] = []
    used = 0
    for row in rows:
        buf.append(row)
        used += size_of(row)
        if used >= max_bytes:
            yield pa.RecordBatch.from_pylist(buf, schema=schema)
            buf, used = [], 0
    if buf:
        yield pa.RecordBatch.from_pylist(buf, schema=schema)


def iter_rows(batches: Iterable[pa.RecordBatch], columns: list[str]) -> Iterator[tuple]:
    """Iterate the given columns of record batches as Python tuples, of which few exist at a time."""
    for batch in batches:
        own = batch.select(columns)
        for start in range(0, own.num_rows, ROWS_AT_ONCE):
            yield from zip(*(c.to_pylist() for c in own.slice(start, ROWS_AT_ONCE).columns))


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Split a partition sorted by `keys` into one Arrow table per key value.

    Rows of one key are contiguous; a group cut by a batch boundary is held
    back until its last row has arrived, so only one group is buffered.
    """
    import pyarrow.compute as pc

    pending: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if pending is not None:
            table = pa.concat_tables([pending, table])
            pending = None
        n = table.num_rows
        if n == 0:
            continue
        change = None
        for k in keys:
            col = table.column(k).combine_chunks()
            # two nulls in a row are one key; a null next to a value is a change
            differs = pc.fill_null(pc.not_equal(col.slice(1), col.slice(0, n - 1)), False)
            null_flip = pc.not_equal(pc.is_null(col.slice(1)), pc.is_null(col.slice(0, n - 1)))
            differs = pc.or_(differs, null_flip)
            change = differs if change is None else pc.or_(change, differs)
        starts = [0] + [i + 1 for i in np.nonzero(np.asarray(change.to_numpy(zero_copy_only=False)))[0].tolist()]
        for s, e in zip(starts[:-1], starts[1:]):
            yield table.slice(s, e - s)
        pending = table.slice(starts[-1])
    if pending is not None and pending.num_rows:
        yield pending


def map_sorted_groups(df, keys: list[str], per_group, schema: str, partitions: int | None = None):
    """Apply `per_group(table) -> RecordBatch | None` to every key group.

    Rows are hash-partitioned by the keys and sorted within partitions, then
    a single Arrow map walks the groups of each partition: one shuffle, and
    no per-group pandas overhead however many small groups there are.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parted = df.repartition(n, *keys).sortWithinPartitions(*keys)

    def run(batches):
        for group in sorted_groups(batches, keys):
            out = per_group(group)
            if out is not None and out.num_rows:
                yield out

    return parted.mapInArrow(run, schema)
