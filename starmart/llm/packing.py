"""Packing documents into training sequences of a fixed number of tokens.

Only the histogram of piece lengths decides the layout, so planning takes the same
time for any number of documents.  Patterns of up to three lengths that fill a
sequence are enumerated, non-negative least squares fits how often each pattern is
used to the histogram, the counts are rounded down to what the histogram holds, and
the pieces left over are packed by best fit.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.window import Window

from starmart.llm.frames import per_partition_count, put_columns, read_table
from starmart.llm.tokens import token_ids, tokenizer_file
from starmart.operators.joins import materialize

SEQUENCE_TOKENS = 2048
FIT_STEPS = 300
# Pieces of one length that one ranking bucket holds on average, at most.
BUCKET_PIECES = 50_000


def fill_patterns(lengths: np.ndarray, size: int) -> np.ndarray:
    """Rows of up to three of the given lengths that sum to `size`, 0 for none.

    Lengths within a row rise.
    """
    there = np.zeros(size + 1, dtype=bool)
    there[lengths] = True
    rows = [np.array([[0, 0, size]])] if there[size] else []
    short = lengths[lengths < size]
    pairs = short[(short <= size - short) & there[size - short]]
    rows.append(np.stack([np.zeros_like(pairs), pairs, size - pairs], axis=1))
    for first in short[short * 3 <= size]:
        second = short[(short >= first) & (short <= size - first - short)]
        second = second[there[size - first - second]]
        rows.append(np.stack([np.full_like(second, first), second, size - first - second], axis=1))
    return np.concatenate(rows).astype(np.int64)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts whose lengths come closest to the histogram.

    Least squares by accelerated projected gradient steps, each weighted by how
    often the pattern's lengths are used by all patterns.
    """
    size = len(histogram)
    used = np.bincount(patterns.ravel(), minlength=size).astype(float)
    used[0] = 0
    step = 1.0 / np.maximum(1.0, used[patterns].max(axis=1))
    goal = histogram.astype(float)
    goal[0] = 0
    x = np.zeros(len(patterns))
    ahead, t = x, 1.0
    for _ in range(FIT_STEPS):
        made = sum(np.bincount(patterns[:, k], weights=ahead, minlength=size) for k in range(3))
        missing = goal - made
        missing[0] = 0
        moved = np.maximum(0.0, ahead + step * missing[patterns].sum(axis=1) / 3)
        grown = (1 + (1 + 4 * t * t) ** 0.5) / 2
        ahead = moved + (t - 1) / grown * (moved - x)
        x, t = moved, grown
    return x


def best_fit(left: dict[int, int], size: int) -> Counter:
    """Pack length -> count, longest first, into the fullest sequence with room.

    Sequences of equal content are handled together, so the work depends on the
    number of different lengths.
    """
    open_by_room: dict[int, Counter] = defaultdict(Counter)
    rooms: list[int] = []
    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                # Fresh sequences take one piece each; later rounds fill them further.
                fill = size // length
                new, rest = divmod(count, fill)
                if new:
                    _add(open_by_room, rooms, size - fill * length, (length,) * fill, new)
                if rest:
                    _add(open_by_room, rooms, size - rest * length, (length,) * rest, 1)
                break
            room = rooms[at]
            content, copies = open_by_room[room].popitem()
            taken = min(copies, count)
            if copies > taken:
                open_by_room[room][content] = copies - taken
            if not open_by_room[room]:
                rooms.pop(at)
            _add(open_by_room, rooms, room - length, (*content, length), taken)
            count -= taken
    total: Counter = Counter()
    for contents in open_by_room.values():
        total.update(contents)
    return total


def _add(open_by_room, rooms, room, content, copies) -> None:
    if not open_by_room[room]:
        insort(rooms, room)
    open_by_room[room][content] += copies


def plan_layout(histogram: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths of a sequence, how many such sequences) that hold the whole histogram."""
    counts = np.zeros(size + 1, dtype=np.int64)
    for length, count in histogram.items():
        counts[length] = count
    layout: Counter = Counter()
    lengths = np.flatnonzero(counts)
    if len(lengths):
        patterns = fill_patterns(lengths, size)
        repeats = np.floor(fit_repeats(patterns, counts) + 0.5).astype(np.int64) \
            if len(patterns) else []
        for k in np.argsort(-np.asarray(repeats), kind="stable"):
            if not repeats[k]:
                break
            parts = tuple(int(v) for v in patterns[k] if v)
            needed = Counter(parts)
            times = min(int(repeats[k]), *(int(counts[v]) // n for v, n in needed.items()))
            if times:
                layout[parts] += times
                for v, n in needed.items():
                    counts[v] -= n * times
        layout.update(best_fit({int(v): int(counts[v]) for v in np.flatnonzero(counts)}, size))
    return sorted(layout.items())


class SlotTable:
    """Where the r-th piece of a length goes: sorted runs of ranks, one per place in a layout row."""

    def __init__(self, layout: list[tuple[tuple[int, ...], int]]):
        ranks: Counter = Counter()
        runs, sequence = [], 0
        for parts, times in layout:
            offset = 0
            for length in parts:
                runs.append((length, ranks[length], sequence, offset))
                ranks[length] += times
                offset += length
            sequence += times
        runs.sort()
        self.length, self.rank, self.sequence, self.offset = (
            np.array(column, dtype=np.int64) for column in (zip(*runs) if runs else [[]] * 4))

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.searchsorted(self.length, length, "left")
        ends = np.searchsorted(self.length, length, "right")
        while True:  # all rows halve their own run at once
            open_ = ends - starts > 1
            if not open_.any():
                return self.sequence[starts] + rank - self.rank[starts], self.offset[starts]
            middle = (starts + ends) // 2
            below = self.rank[middle.clip(max=len(self.rank) - 1)] <= rank
            starts, ends = (np.where(open_ & below, middle, starts),
                            np.where(open_ & ~below, middle, ends))


def cut_pieces(df: DataFrame, tokens: str = "tokens", size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: `df` with piece, start, length, and `tokens` cut to the piece.

    Rows of up to `size` tokens stay whole.  A longer one is cut into pieces of `size`
    tokens, of which the first may be shorter.  Rows without tokens have no piece.
    """
    n = F.floor(F.length(tokens) / 4).cast("int")
    first = F.pmod(n - 1, F.lit(size)) + 1
    pieces = F.transform(
        F.sequence(F.lit(0), F.floor((n - 1) / size).cast("int")),
        lambda i: F.struct(
            i.alias("piece"),
            F.when(i == 0, 0).otherwise(first + (i - 1) * size).cast("long").alias("start"),
            F.when(i == 0, first).otherwise(size).cast("long").alias("length")))
    rows = df.where(F.length(tokens) >= 4).withColumn("__piece", F.explode(pieces))
    return put_columns(rows, {
        "piece": F.col("__piece.piece"), "start": F.col("__piece.start"),
        "length": F.col("__piece.length"),
        tokens: F.substring(F.col(tokens), (F.col("__piece.start") * 4 + 1).cast("int"),
                            (F.col("__piece.length") * 4).cast("int")),
    }).drop("__piece")


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """`pieces` with `sequence_id` and `offset`: its sequence and place there, gapless from 0.

    `pieces` has `length` (1..size) and columns that identify a piece; carry no token
    data, since the rows are written and shuffled.  Repeated rows are pieces of their
    own.  Equal lengths are interchangeable, so a piece needs only its rank among
    those of its length; ranks are counted in buckets, so one common length stays
    spread.  An empty input gives no rows.
    """
    columns = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    key = [F.col(f"`{c}`") for c in columns]
    pieces = materialize(pieces.select(*key))
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    layout = plan_layout(histogram, size)
    slots = SlotTable(layout)
    buckets = per_partition_count(sum(histogram.values()), BUCKET_PIECES)
    # The partition a row was written in also splits one repeated row.
    bucketed = pieces.withColumn("__bucket", F.pmod(
        F.xxhash64(*key, F.col("_metadata.file_name"), F.col("_metadata.row_index")),
        F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("__bucket")
    starts = (bucketed.groupBy("length", "__bucket").agg(F.count(F.lit(1)).alias("__n"))
              .select("length", "__bucket", (F.sum("__n").over(before) - F.col("__n")).alias("__start")))
    within = Window.partitionBy("length", "__bucket").orderBy(*key)
    ranked = (bucketed.withColumn("__rank", F.row_number().over(within) - 1)
              .join(starts, ["length", "__bucket"]))

    @arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        found = slots.find(length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(v) for v in found], ["sequence_id", "offset"])

    placed = ranked.withColumn("__slot", place("length", F.col("__rank") + F.col("__start")))
    return placed.select(*key, "__slot.sequence_id", "__slot.offset")


def tokenized(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """`docs` with `tokens`: the text's ids and the closing id 0; a NULL text is empty."""
    closed = F.concat(token_ids(F.col(text), tokenizer), F.lit(b"\0\0\0\0"))
    return put_columns(docs, {"tokens": closed})


def document_packing(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Place of every piece of every document, with a checksum of its ids."""
    tokens = tokenized(docs.select("doc_id", "text"), tokenizer or tokenizer_file())
    pieces = cut_pieces(tokens.select("doc_id", "tokens")).select(
        "doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"))
    return pack_pieces(pieces)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into as few 2048-token training sequences as the plan finds."""
    return document_packing(read_table(spark, folder, "documents"))
