"""Removing byte strings that occur more than once in a corpus, found with suffix arrays.

One suffix array over a whole corpus would need one machine. Instead, every
window of `window` bytes is filed under its anchor, the part of it (about half
its length) with the lowest hash. Equal windows have equal anchors, so windows
need comparing only with those of the same anchor, and neighbouring windows
share one: together they are a segment, the text around one anchor. Segments
whose anchor occurs once hold nothing repeated. The others meet by anchor, equal
ones merged beforehand, and a suffix array over them, in which one symbol stands
for the anchor, puts equal windows next to each other.

The suffix array is built by grouping (`suffix_order`), in linear time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whisker.llm.common import documents, encoded, shuffle_partitions, staged, text_slices

WINDOW_BYTES = 200
#: Windows that may share an anchor; the bits of one number name them.
MAX_SPREAD = 60
#: Bytes hashed at a time, and symbols sorted at a time.
PIECE, SORTED = 1 << 20, 1 << 16
#: The bitmap of repeated anchors has at most 2**29 slots, and is made in blocks of 2**20.
MAX_SLOT_BITS, BLOCK_BITS = 29, 20
#: Different segments of one anchor, roughly, that one task sorts. The windows of more are counted by Spark.
MAX_SEGMENTS = 10_000

_FACTOR, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xBF58476D1CE4E5B9)
_BYTE_VALUES = np.random.default_rng(13).integers(0, 1 << 64, 256, np.uint64)


def _powers(factor: int) -> np.ndarray:
    powers = np.full(PIECE, factor % (1 << 64), np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_POWERS, _INVERSE = _powers(_FACTOR), _powers(pow(_FACTOR, -1, 1 << 64))


def _spread(window: int) -> int:
    return min(MAX_SPREAD, (window + 1) // 2)


def _anchors(text: bytes, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, place and hash of the anchors of a text, in order."""
    spread = _spread(window)
    part = window - spread + 1
    found = [np.zeros((4, 0), np.uint64)]
    for offset in range(0, len(text) - window + 1, PIECE - window + 1):
        piece = np.frombuffer(text, np.uint8, min(PIECE, len(text) - offset), offset)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[piece] * _POWERS[:len(piece)])))
        hashes = (sums[part:] - sums[:-part]) * _INVERSE[:len(piece) - part + 1]
        hashes = (hashes ^ hashes >> np.uint64(32)) * _MIX
        # the place in the lowest bits decides between equal parts, and comes out with the minimum
        lowest = hashes & ~np.uint64(PIECE - 1) | np.arange(len(hashes), dtype=np.uint64)
        length = 1
        while 2 * length <= spread:
            lowest = np.minimum(lowest[:-length], lowest[length:])
            length *= 2
        if length < spread:
            lowest = np.minimum(lowest[:len(lowest) - spread + length], lowest[spread - length:])
        places = lowest & np.uint64(PIECE - 1)
        first = np.flatnonzero(np.concatenate(([True], places[1:] != places[:-1])))
        at = places[first]
        found.append(np.stack((first.astype(np.uint64) + np.uint64(offset), np.diff(np.append(first, len(places))).astype(np.uint64),
                               at + np.uint64(offset), hashes[at] * _MIX)))     # low hashes alone would lie close together
    starts, widths, places, keys = np.concatenate(found, axis=1)
    return starts.astype(np.int64), widths.astype(np.int64), places.astype(np.int64), keys.view(np.int64)


def repeated_anchors(docs: DataFrame, text: str, window: int) -> DataFrame:
    """`anchor` hashes that occur more than once in the corpus."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text):
                found = [_anchors(t, window)[3] for t in encoded(part.column(text)) if len(t) >= window]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found))], names=["anchor"])

    return docs.select(text).mapInArrow(run, "anchor long").groupBy("anchor").count().where("count > 1").select("anchor")


def _slots(anchors: np.ndarray, bits: int) -> np.ndarray:
    return (anchors.view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)


def screen(anchors: DataFrame) -> tuple[int, Broadcast]:
    """Bitmap of the slots that `anchors` fall on, and the number of bits that name a slot.

    There are 64 slots or more for each anchor, up to 64 MB in all. Anchors
    that pass without being among them cost time, but find no equal windows.
    """
    bits = min(MAX_SLOT_BITS, max(BLOCK_BITS, (64 * anchors.count()).bit_length()))

    def mark(rows: pa.Table) -> pa.Table:
        slots = _slots(rows["anchor"].to_numpy(), bits)
        block = np.zeros(1 << BLOCK_BITS, bool)
        block[slots % len(block)] = True
        return pa.table({"block": pa.array([slots[0] // len(block)], pa.int64()), "marks": pa.array([np.packbits(block).tobytes()], pa.binary())})

    bitmap = np.zeros(1 << bits - 3, np.uint8)
    blocks = 1 << bits - BLOCK_BITS     # the highest bits of an anchor name its block
    in_blocks = anchors.withColumn("block", F.shiftrightunsigned("anchor", 64 - bits + BLOCK_BITS) if blocks > 1 else F.lit(0))
    for row in in_blocks.groupBy("block").applyInArrow(mark, "block long, marks binary").toLocalIterator():
        bitmap[row["block"] << BLOCK_BITS - 3:(row["block"] + 1) << BLOCK_BITS - 3] = np.frombuffer(row["marks"], np.uint8)
    return bits, anchors.sparkSession.sparkContext.broadcast(bitmap)


def segments(docs: DataFrame, text: str, window: int, anchors: DataFrame) -> DataFrame:
    """Where the given `anchors`, and a few others, stand, with the text around: `before` bytes of `rest` stand before the anchor, the others after it."""
    part = window - _spread(window) + 1
    bits, bitmap = screen(anchors)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slice_ in text_slices(batch, text):
                found, rest = [np.zeros((4, 0), np.int64)], []
                for row, t in enumerate(encoded(slice_.column(text))):
                    if len(t) >= window:
                        own = np.stack(_anchors(t, window))
                        slots = _slots(own[3], bits)
                        starts, widths, places, keys = own[:, np.unpackbits(bitmap.value[slots >> 3][:, None], axis=1)[np.arange(len(slots)), slots & 7] == 1]
                        found.append(np.stack((np.full(len(starts), row), starts, keys, places - starts)))
                        rest += [t[a:p] + t[p + part:e] for a, p, e in
                                 zip(starts.tolist(), places.tolist(), (starts + widths + window - 1).tolist())]
                rows, starts, keys, before = np.concatenate(found, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [slice_.column("_copy").take(pa.array(rows)), pa.array(starts), pa.array(keys), pa.array(before.astype(np.int32)),
                     pa.array(rest, pa.binary())], names=["_copy", "start", "anchor", "before", "rest"])

    return docs.select("_copy", text).mapInArrow(run, "_copy long, start long, anchor long, before int, rest binary")


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in ascending order. The last symbol must be the only smallest one.

    Suffixes are grouped by their first symbol. Groups are then taken from the
    highest down. Each suffix of a group points to the nearest one before it in
    a lower group. Those pointed at sort after the rest of their own group, the
    more pointers the later, so they leave it for a new group right behind.
    In the end suffixes share a group if they share their longest prefix that
    is a Lyndon word. Walking up the finished order puts the suffixes before
    each one, along the pointers, at the front of their groups.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    slot = np.empty(n, np.int64)
    slot[order] = np.arange(n)
    ordered = symbols[order]
    group = np.searchsorted(ordered, symbols).tolist()              # a group is named by its first slot
    stop = np.searchsorted(ordered, ordered, "right").tolist()      # by group
    members, slot = order.tolist(), slot.tolist()
    before = [-1] * n

    def move_back(i: int, to: int) -> None:
        other, old = members[to], slot[i]
        members[old], members[to], slot[other], slot[i] = other, i, old, to

    end = n
    while end > 0:
        own = group[members[end - 1]]
        if end - own == 1:
            i = members[own]
            j = i - 1
            while j >= 0 and group[j] >= own:
                j = before[j]
            before[i] = j
            if j >= 0:
                theirs = group[j]
                last = stop[theirs] - 1
                if last > theirs:
                    move_back(j, last)
                    group[j], stop[last], stop[theirs] = last, last + 1, last
        else:
            pointers: dict[int, int] = {}
            for i in sorted(members[own:end]):
                j = i - 1
                while j >= 0 and group[j] >= own:
                    j = before[j]
                before[i] = j
                if j >= 0:
                    pointers[j] = pointers.get(j, 0) + 1
            leaving: dict[tuple[int, int], list[int]] = {}
            for j, count in pointers.items():
                leaving.setdefault((-count, group[j]), []).append(j)
            for (_, theirs), moved in sorted(leaving.items()):
                last = stop[theirs]
                new = last - len(moved)
                if new > theirs:
                    for to, j in enumerate(moved, new):
                        move_back(j, to)
                    for j in moved:
                        group[j] = new
                    stop[new], stop[theirs] = last, new
        end = own

    result, front, placed = [n - 1] * n, list(range(n)), [False] * n
    for place in range(n):
        i = result[place] - 1
        while i >= 0 and not placed[i]:
            own = group[i]
            result[front[own]] = i
            front[own] += 1
            placed[i] = True
            i = before[i]
    return np.array(result)


def _repeated_windows(anchors: list[int], before: list[int], rest: list[bytes], spread: int) -> np.ndarray:
    """For each segment and window in it, whether another window of these segments is equal."""
    joined = np.frombuffer(b"".join(rest), np.uint8)
    sizes = np.fromiter(map(len, rest), np.int64, len(rest)) + 2    # with the anchor and a separator
    begins = np.cumsum(sizes) - sizes
    symbols = np.zeros(int(sizes.sum()) + 1, np.int32)
    marks, separators = begins + np.array(before), begins + sizes - 1
    plain = np.ones(len(symbols), bool)
    plain[marks] = plain[separators] = plain[-1] = False
    symbols[plain] = joined.astype(np.int32) + 2
    symbols[separators] = 1
    symbols[marks] = np.unique(anchors, return_inverse=True)[1] + 258
    owner = np.repeat(np.arange(len(rest)), sizes)
    place = np.arange(len(owner)) - begins[owner]
    complete = np.append(place + spread <= sizes[owner] - 1, False)
    order = suffix_order(symbols)
    left, right = order[:-1], order[1:]
    both = complete[left] & complete[right]
    left, right = left[both], right[both]
    windows = np.lib.stride_tricks.sliding_window_view(symbols, spread)
    repeated = np.zeros((len(rest), spread), bool)
    for i in range(0, len(left), 1 << 15):
        a, b = left[i:i + (1 << 15)], right[i:i + (1 << 15)]
        equal = (windows[a] == windows[b]).all(axis=1)
        for found in (a[equal], b[equal]):
            repeated[owner[found], place[found]] = True
    return repeated


def _sort_segments(batches: Iterable[pa.RecordBatch], spread: int) -> Iterator[pa.RecordBatch]:
    """Windows that occur again among the segments of a partition, which come ordered by anchor."""
    bits = np.left_shift(np.int64(1), np.arange(spread))

    def judged(rows: list[tuple]) -> pa.RecordBatch:
        anchors, digests, before, rest, copies = map(list, zip(*rows))
        repeated = np.zeros((len(rows), spread), bool)
        keys = np.array(anchors)
        alone = np.concatenate(([True], keys[1:] != keys[:-1])) & np.concatenate((keys[1:] != keys[:-1], [True]))
        compared = np.flatnonzero(~alone)
        if len(compared):
            repeated[compared] = _repeated_windows(*([column[i] for i in compared.tolist()] for column in (anchors, before, rest)), spread)
        repeated[np.array(copies) > 1] = True       # windows past a segment's end are left out when it is applied
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(digests, pa.int64()), pa.array(repeated @ bits)],
                                          names=["anchor", "digest", "repeated"])

    rows: list[tuple] = []
    size, last = 0, None
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "digest", "before", "rest", "copies"))):
            if size > SORTED and row[0] != last:
                yield judged(rows)
                rows, size = [], 0
            rows.append(row)
            size, last = size + len(row[3]) + 2, row[0]
    if rows:
        yield judged(rows)


def _count_windows(classes: DataFrame, spread: int) -> DataFrame:
    """What `_sort_segments` returns, for anchors with too many segments for one task: equal windows are counted."""
    last = F.length("rest") - (spread - 1)
    windows = classes.select("anchor", "digest", "copies", "before", "rest", F.explode(F.sequence(F.lit(0), last)).alias("i")).select(
        "anchor", "digest", "copies", "i", (F.col("before") - F.col("i")).alias("mark"), F.substring("rest", F.col("i") + 1, F.lit(spread - 1)).alias("window"))
    key = ["anchor", "mark", "window"]
    repeated = windows.groupBy(*key).agg(F.sum("copies").alias("n")).where("n > 1").drop("n")
    return windows.join(repeated, key).groupBy("anchor", "digest").agg(F.expr("sum(shiftleft(1L, i))").alias("repeated"))


def repeated_windows(docs: DataFrame, text: str, window: int, max_segments: int = MAX_SEGMENTS) -> DataFrame:
    """`_copy`, `start`, `width`, `repeated`: bit i names the window `start` + i, if it occurs again; `width` windows exist."""
    spread = _spread(window)
    anchors = staged(repeated_anchors(docs, text, window), "repeated-anchors")
    found = staged(segments(docs, text, window, anchors), "segments", compression="zstd").withColumn("digest", F.xxhash64("before", "rest"))
    classes = found.groupBy("anchor", "digest", "before", "rest").agg(F.count(F.lit(1)).alias("copies"))
    # a rough count will do, and takes no more room than an exact count of rows
    crowded = staged(found.groupBy("anchor").agg(F.approx_count_distinct("digest", 0.3).alias("n")).where(F.col("n") > max_segments).select("anchor"), "crowded-anchors")
    judged = (classes.join(crowded, "anchor", "left_anti").repartition(shuffle_partitions(docs.sparkSession), "anchor")
              .sortWithinPartitions("anchor").mapInArrow(lambda batches: _sort_segments(batches, spread),
                                                         "anchor long, digest long, repeated long"))
    if not crowded.isEmpty():
        judged = judged.unionByName(_count_windows(classes.join(crowded, "anchor", "left_semi"), spread))
    return (found.select("_copy", "start", "anchor", "digest", (F.length("rest") - (spread - 2)).alias("width"))
            .join(judged.where("repeated <> 0"), ["anchor", "digest"]).select("_copy", "start", "width", "repeated"))


def removed_spans(windows: DataFrame, window: int) -> DataFrame:
    """`_copy` and its `_spans`, the stretches of bytes that the repeated windows of `repeated_windows` cover."""
    bits = np.arange(MAX_SPREAD)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

    def covered(own: pa.StructArray) -> list[dict]:
        start, width, repeated = (own.field(name).to_numpy(zero_copy_only=False)[:, None] for name in ("start", "width", "repeated"))
        starts = np.sort((start + bits)[(repeated >> bits & 1 == 1) & (bits < width)])
        breaks = np.flatnonzero(np.diff(starts) > window)
        return [{"start": a, "stop": b + window} for a, b in zip(starts[np.append(0, breaks + 1)].tolist(), starts[np.append(breaks, -1)].tolist())]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = pa.array([covered(own.values) for own in batch.column("windows")], kind)
            yield pa.RecordBatch.from_arrays([batch.column("_copy"), spans], names=["_copy", "_spans"])

    return (windows.groupBy("_copy").agg(F.collect_list(F.struct("start", "width", "repeated")).alias("windows"))
            .mapInArrow(run, "_copy long, _spans array<struct<start: long, stop: long>>"))


def remove_repeated_bytes(docs: DataFrame, text: str = "text", window: int = WINDOW_BYTES, max_segments: int = MAX_SEGMENTS) -> DataFrame:
    """Cut every byte covered by a string of `window` bytes that also starts anywhere else, in any document.

    All occurrences go, the first one too. Strings may overlap, and are judged
    on the input, not on what is left. Adds `kept` (the bytes left, which may
    cut a character in two), `n_bytes`, `n_removed` and `n_spans`, the number of
    removed stretches; input columns of these names are replaced. A null text
    stays null and counts as empty. Repeated rows are copies of each other.
    """
    if window < 2:
        raise ValueError("strings need at least two bytes")
    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    docs = docs.drop(*added, "_copy", "_spans").withColumn("_copy", F.xxhash64("doc_id", text))
    spans = staged(removed_spans(repeated_windows(docs, text, window, max_segments), window), "repeated-spans")
    columns = [c for c in docs.columns if c != "_copy"]
    joined = docs.join(spans, "_copy", "left").select(*columns, "_spans")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema.fields[:-1]),
                        "kept binary, n_bytes long, n_removed long, n_spans long"])

    def cut(text_bytes: bytes, spans: list[dict]) -> tuple[bytes, int, int, int]:
        begins, ends = [0, *(s["stop"] for s in spans)], [*(s["start"] for s in spans), len(text_bytes)]
        kept = b"".join(text_bytes[a:b] for a, b in zip(begins, ends))
        return kept, len(text_bytes), len(text_bytes) - len(kept), len(spans)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text):
                valid = part.column(text).is_valid().to_pylist()
                kept, *counts = zip(*map(cut, encoded(part.column(text)), (s or [] for s in part.column("_spans").to_pylist())))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in columns), pa.array([k if v else None for k, v in zip(kept, valid)], pa.binary()),
                     *(pa.array(c, pa.int64()) for c in counts)], names=[*columns, *added])

    return joined.mapInArrow(run, schema)


def repeated_bytes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once strings of 200 bytes that occur more than once are cut."""
    found = remove_repeated_bytes(documents(spark, tables_dir).select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2(F.coalesce("kept", F.lit(b"")), 256).alias("kept_sha256"))
