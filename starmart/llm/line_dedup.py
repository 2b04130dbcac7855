"""Removal of lines that repeat an earlier line, exactly or nearly.

An exact set-similarity join over the five-word shingles of lines.  Shingles are
ordered by rarity, and two lines can only reach the threshold if they share one of
their rarest few (prefix filter), have similar sizes (length filter), enough shingles
left from the shared one on (positional filter) and few differing bits in a parity
bitmap, which never exceed the differing shingles.  What passes is verified on the
full sets.

One earlier match is enough to remove a line.  So lines are compared with a few early
ones of each shared shingle first, and only those that match none of them with all
others: a large group of similar lines does not produce all its pairs.

Full sets are far larger than the rest, so they are never stored: texts are read again
for the lines that need theirs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starmart.llm.frames import read_table, row_place, stored
from starmart.llm.near_dedup import shingle_sets, word_shingles
from starmart.llm.spans import SHINGLE_BATCH_BYTES, SpanHasher, TextBatch
from starmart.operators.joins import checked_broadcast, materialize, release
from starmart.session import small_arrow_batches

SHINGLE_WORDS = 5
# Jaccard similarity in percent.
THRESHOLD = 80
# Shingles are counted by hash in so many cells; those of one cell rank alike.
COUNT_CELLS = 1 << 17
# Early lines of each shared shingle that all others are compared with first.
PIVOTS = 8
# Full sets are joined twice, and each broadcast holds them several times over in Spark's driver.
SETS_BROADCAST_BYTES = 1 << 20
LINE = pa.struct([("line", pa.int32()), ("key", pa.int64()), ("size", pa.int32()), ("bits", pa.int64()),
                  ("prefix", pa.list_(pa.int64()))])
LINES = "array<struct<line:int,key:bigint,size:int,bits:bigint,prefix:array<bigint>>>"


@cache
def word_characters() -> np.ndarray:
    """Whether each code point is a letter or digit."""
    return np.fromiter((chr(i).isalnum() for i in range(0x110000)), dtype=bool, count=0x110000)


def plain_lines(text: str | None) -> list[bytes]:
    """The words of each line: letters and digits, in lower case, with one space between."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le"), dtype=np.uint32).copy()
    codes[~word_characters()[codes] & (codes != 10)] = 32
    return [b" ".join(line.split()) for line in codes.tobytes().decode("utf-32-le").encode().split(b"\n")]


class LineSets:
    """The shingle sets of some lines: `owners` and `shingles` ordered by line, and a key per line.

    `keys` are equal for lines of equal words.
    """

    def __init__(self, lines: list[bytes]):
        batch = TextBatch(lines)
        hasher = SpanHasher(batch.data)
        self.keys = hasher.hash(batch.starts, batch.ends).view(np.int64)
        self.owners, self.shingles = shingle_sets(batch, SHINGLE_WORDS, hasher)
        self.sizes = np.bincount(self.owners, minlength=len(lines))


def line_groups(texts: Iterable[pa.Scalar]) -> Iterator[tuple[list[int], list[bytes]]]:
    """(lines of each text, all their words) for runs of texts of bounded size."""
    counts, held, size = [], [], 0
    for text in texts:
        lines = plain_lines(text.as_py())
        counts.append(len(lines))
        held += lines
        size += sum(map(len, lines))
        if size > SHINGLE_BATCH_BYTES:
            yield counts, held
            counts, held, size = [], [], 0
    if counts:
        yield counts, held


def cell_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(cell, n): how many shingles of the task's lines fall in each cell."""
    total = np.zeros(COUNT_CELLS, dtype=np.int64)
    for batch in batches:
        for _, lines in line_groups(batch[0]):
            _, shingles = word_shingles(TextBatch(lines), SHINGLE_WORDS)
            total += np.bincount(shingles % np.uint64(COUNT_CELLS), minlength=COUNT_CELLS)
    cell = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], ["cell", "n"])


def rarest_shingles(common: np.ndarray) -> Callable[[pa.Array], pa.Array]:
    """A function that lists the lines with words of each text.

    `common` ranks the cells of shingles, the rarest first.
    """
    def listed(texts: pa.Array) -> pa.Array:
        parts = []
        for counts, lines in line_groups(texts):
            sets = LineSets(lines)
            # Lines stay apart, and shingles that are equally common in the order they have.
            order = np.argsort(sets.owners * len(common) + common[sets.shingles % np.uint64(COUNT_CELLS)], kind="stable")
            filled = np.flatnonzero(sets.sizes)
            sizes = sets.sizes[filled]
            first = np.cumsum(sizes) - sizes
            bits = np.bitwise_xor.reduceat(np.uint64(1) << (sets.shingles & np.uint64(63)), first) \
                if len(filled) else np.zeros(0, np.uint64)
            most = sizes - -(-sizes * THRESHOLD // 100) + 1
            place = np.arange(len(order)) - np.repeat(first, sizes)
            prefix = sets.shingles[order][place < np.repeat(most, sizes)].view(np.int64)
            text_ends = np.cumsum(counts)
            text = np.searchsorted(text_ends, filled, side="right")
            number = filled - (text_ends - counts)[text]
            rows = pa.StructArray.from_arrays(
                [pa.array(number, pa.int32()), pa.array(sets.keys[filled]), pa.array(sizes, pa.int32()),
                 pa.array(bits.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.cumsum([0, *most]), pa.int32()), pa.array(prefix))],
                fields=list(LINE))
            ends = np.cumsum([0, *np.bincount(text, minlength=len(counts))])
            parts.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(LINE))
    return listed


def full_sets(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    """The shingles of the wanted lines of each text, in order."""
    rows = []
    for text, numbers in zip(texts, wanted):
        lines = plain_lines(text.as_py())
        sets = LineSets([lines[i] for i in numbers.as_py()])
        rows.append(np.split(sets.shingles.view(np.int64), np.cumsum(sets.sizes)[:-1]))
    return pa.array(rows, pa.list_(pa.list_(pa.int64())))


def split_lines(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """Lines with words: place (doc, row, line), key, size, bits and prefix, the rarest shingles.

    `place` orders lines by document id, then by position.
    """
    with small_arrow_batches(docs.sparkSession):
        counted = (docs.select(text).mapInArrow(cell_counts, "cell long, n long")
                   .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
    total = np.zeros(COUNT_CELLS, dtype=np.int64)
    total[counted["cell"].to_numpy()] = counted["n"].to_numpy()
    lines = arrow_udf(rarest_shingles(np.argsort(np.argsort(total, kind="stable"))), LINES)
    return (docs.select(row_place().alias("row"), F.col(doc_id).alias("doc"), F.inline(lines(text)))
            .select(F.struct("doc", "row", "line").alias("place"), "key", "size", "bits", "prefix"))


def _least_overlap(a: Column, b: Column) -> Column:
    """Shingles two sets of these sizes must share to reach the threshold."""
    return F.ceil((a + b) * THRESHOLD / (100.0 + THRESHOLD) - 1e-9)


def _possible_pairs(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """(earlier, key) of entries with a common shingle that pass all filters."""
    size_a, size_b = F.col("a.size"), F.col("b.size")
    overlap = _least_overlap(size_a, size_b)
    left = F.least(size_a - F.col("a.at"), size_b - F.col("b.at"))
    differing = F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits")))
    return materialize(
        earlier.alias("a").join(later.alias("b"), (F.col("a.shingle") == F.col("b.shingle"))
                                & (F.col("a.first") < F.col("b.first"))
                                & (size_a * 100 >= size_b * THRESHOLD)
                                & (size_b * 100 >= size_a * THRESHOLD)
                                & (left + F.least("a.at", "b.at") >= overlap)
                                & (differing <= size_a + size_b - 2 * overlap))
        .select(F.col("a.key").alias("earlier"), F.col("b.key").alias("key")).distinct())


def _verified(pairs: DataFrame, distinct: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """Keys of the later lines whose pair reaches the threshold on the full sets."""
    paired = pairs.select("key").union(pairs.select("earlier"))
    wanted = checked_broadcast(
        distinct.join(paired, "key", "left_semi").groupBy(F.col("first.row").alias("row"))
        .agg(F.collect_list(F.struct("key", "first.line")).alias("lines")))
    found = docs.select(row_place().alias("row"), text).join(wanted, "row")
    shingles = arrow_udf(full_sets, "array<array<bigint>>")(text, F.col("lines.line"))
    sets = checked_broadcast(
        found.select(F.explode(F.arrays_zip(F.col("lines.key").alias("key"), shingles.alias("shingles"))).alias("s"))
        .select("s.key", "s.shingles"), max_bytes=SETS_BROADCAST_BYTES)
    both = pairs.join(sets, "key").join(sets.toDF("earlier", "others"), "earlier")
    same = F.size(F.array_intersect("shingles", "others"))
    union = F.size("shingles") + F.size("others") - same
    similar = materialize(both.where(same * 100 >= union * THRESHOLD).select("key").distinct())
    release(pairs, wanted, sets)
    return similar


def similar_earlier_lines(distinct: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """Keys of lines similar to a different line whose first occurrence is earlier."""
    rarest = distinct.select("key", F.posexplode("prefix").alias("at", "shingle"))
    # Most rare shingles stand in one line only; just the shared ones go on.
    shared = materialize(
        rarest.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("shingle"))).where("n > 1").drop("n"))
    entries = materialize(shared.join(distinct.select("key", "first", "size", "bits"), "key"))
    release(shared)
    early = F.min(F.struct("first", "key", "at", "size", "bits")).alias("early")
    pivots = (entries.groupBy("shingle", F.pmod("key", F.lit(PIVOTS)).alias("part")).agg(early)
              .select("shingle", "early.*"))
    similar = _verified(_possible_pairs(pivots, entries), distinct, docs, text)
    unmatched = entries.join(similar, "key", "left_anti")
    more = _verified(_possible_pairs(entries, unmatched), distinct, docs, text)
    release(entries)
    return similar.union(more)


def remove_repeated_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """`docs` with `text` lacking repeated lines, and n_removed, the number taken out.

    A line goes when an earlier line of the table, by document id and position, has
    the same words or a Jaccard similarity of at least 0.8 on five-word shingles.
    Lines under five words have one shingle and go only if they have the same words.
    Lines without words always stay, and so do NULL and empty texts and every row.
    An input column `n_removed` is replaced.
    """
    docs = stored(docs)
    lines = materialize(split_lines(docs, text, doc_id))
    distinct = materialize(lines.groupBy("key").agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("n"),
        *[F.first(c).alias(c) for c in ("size", "bits", "prefix")]))
    similar = similar_earlier_lines(distinct, docs, text).withColumn("similar", F.lit(True))
    doomed = materialize(
        distinct.select("key", "first", "n").join(similar, "key", "left").where("n > 1 OR similar"))
    removed = checked_broadcast(
        lines.select("key", "place").join(doomed, "key")
        .where(F.col("similar") | (F.col("place") != F.col("first")))
        .groupBy(F.col("place.row").alias("__row")).agg(F.collect_list("place.line").alias("__gone")))
    release(lines, distinct, doomed)
    marked = docs.withColumn("__row", row_place()).join(removed, "__row", "left")
    kept = F.array_join(F.filter(
        F.split(F.col(text), "\n"), lambda _, i: ~F.array_contains("__gone", i)), "\n")
    columns = {c: F.when(F.col("__gone").isNull(), F.col(text)).otherwise(kept) if c == text
               else F.col(f"`{c}`") for c in docs.columns if c.lower() != "n_removed"}
    return marked.select(*[v.alias(c) for c, v in columns.items()],
                         F.greatest(F.size("__gone"), F.lit(0)).alias("n_removed"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its repeated lines."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)
