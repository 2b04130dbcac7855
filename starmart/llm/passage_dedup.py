"""Removal of passages that stand in the corpus more than once, to the byte.

Two suffixes of the corpus repeat a passage if they agree in their first 400 bytes, so
suffixes are sorted to that depth only, by passes in the manner of a radix sort.  Each
pass deals suffixes into groups by one more part of those bytes; a suffix alone in
its group is unique and leaves.  Suffixes that are equal at full depth are exactly
the repeated passages.

The part that decides first is the gram of smallest hash within the 400 bytes.
Neighbouring suffixes mostly share it, so one row stands for a run of about a hundred
suffixes.  The second pass compares runs as a whole, and only runs that differ from
others with the same gram are split into single suffixes for the last pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starmart.llm.frames import put_columns, read_table, row_place, stored, text_or_empty
from starmart.llm.spans import SpanHasher, TextBatch, text_batches
from starmart.operators.joins import checked_broadcast, materialize, release

PASSAGE_BYTES = 400
GRAM_BYTES = 200
RUNS = "array<struct<start:int,end:int,gram:bigint,whole:bigint>>"
RUN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("gram", pa.int64()), ("whole", pa.int64())])
SPANS = "array<struct<start:int,length:int>>"
SPAN = pa.struct([("start", pa.int32()), ("length", pa.int32())])


def _smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of values[i : i + width] for every i with a full window."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(values)] = values
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def suffix_runs(batch: TextBatch, passage: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of suffix starts that share their deciding gram.

    Returns text number, first and last start (within the batch), the gram's hash, and
    the hash of all bytes that the run's passages cover.
    """
    n = len(batch.data)
    long = batch.ends - batch.starts >= passage
    if not long.any():
        return tuple(np.zeros(0, np.int64) for _ in range(3)) + (np.zeros(0, np.uint64),) * 2
    hasher = SpanHasher(batch.data)
    at = np.arange(n - gram + 1)
    # Hash above, place below: equal grams in a passage go by the first.
    bits = np.uint64(int(n).bit_length())
    grams = hasher.hash(at, at + gram) >> bits << bits | at.astype(np.uint64)
    anchor = (_smallest_within(grams, passage - gram + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    inside = np.zeros(n + 1, dtype=np.int8)
    inside[batch.starts[long]] += 1
    inside[batch.ends[long] - passage + 1] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    starts = np.flatnonzero(inside)
    chosen = anchor[starts]
    # Grams lie within their text, so the gram changes with the text.
    change = np.flatnonzero(np.diff(chosen)) + 1
    first = starts[np.concatenate([[0], change])]
    last = starts[np.concatenate([change - 1, [len(starts) - 1]])]
    place = chosen[np.concatenate([[0], change])]
    return (np.searchsorted(batch.ends, first), first, last, hasher.hash(place, place + gram),
            hasher.hash(first, last + passage))


def _runs(texts: pa.Array, passage: int, gram: int) -> pa.Array:
    parts = []
    for batch in text_batches(texts):
        text, first, last, grams, whole = suffix_runs(batch, passage, gram)
        offset = batch.starts[text]
        runs = pa.StructArray.from_arrays(
            [pa.array(first - offset, pa.int32()), pa.array(last - offset, pa.int32()),
             pa.array(grams.view(np.int64)), pa.array(whole.view(np.int64))], fields=list(RUN))
        ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(batch)))])
        parts.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(RUN))


def _single_suffixes(texts: pa.Array, runs: pa.Array, passage: int) -> pa.Array:
    """Hashes at full depth of the suffixes of each run, a list per run."""
    result = []
    for text, listed in zip(texts, runs):
        data = np.frombuffer((text.as_py() or "").encode(), dtype=np.uint8)
        hasher = SpanHasher(data)
        result.append([hasher.hash(at := np.arange(r["start"], r["end"] + 1), at + passage).view(np.int64)
                       for r in listed.as_py()])
    return pa.array(result, pa.list_(pa.list_(pa.int64())))


def _covered(found: pa.Array, passage: int) -> pa.Array:
    """Maximal spans covered by passages that start where each row says."""
    rows = []
    for listed in found:
        starts = np.sort(np.concatenate([
            np.array(r["some"]) + r["start"] if r["some"] is not None else np.arange(r["start"], r["end"] + 1)
            for r in listed.as_py()]))
        gaps = np.flatnonzero(np.diff(starts) > passage)
        first, last = starts[[0, *gaps + 1]], starts[[*gaps, len(starts) - 1]]
        rows.append([{"start": a, "length": b - a + passage} for a, b in zip(first.tolist(), last.tolist())])
    return pa.array(rows, pa.list_(SPAN))


def _cut(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """The bytes outside the removed spans."""
    rows = []
    for text, spans in zip(texts, removed):
        data, at, kept = (text.as_py() or "").encode(), 0, []
        for span in spans.as_py():
            kept.append(data[at:span["start"]])
            at = span["start"] + span["length"]
        rows.append(b"".join([*kept, data[at:]]))
    return pa.array(rows, pa.binary())


def repeated_spans(docs: DataFrame, text: str, passage: int, gram: int) -> DataFrame:
    """(row, removed): spans of each row of `docs` that repeated passages cover."""
    def runs_of(texts: pa.Array) -> pa.Array:
        return _runs(texts, passage, gram)

    def suffixes_of(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return _single_suffixes(texts, runs, passage)

    def spans_of(found: pa.Array) -> pa.Array:
        return _covered(found, passage)

    row = row_place().alias("row")
    of_gram = F.count(F.lit(1)).over(Window.partitionBy("gram"))
    # First pass: a gram that no other run has decides that its run is unique.
    # The runs are unfolded where they are made: from a column of their own, Spark would make them twice.
    runs = materialize(
        docs.select(row, F.inline(arrow_udf(runs_of, RUNS)(text_or_empty(text))))
        .withColumn("n", of_gram).where("n > 1").drop("n"))
    contents = materialize(runs.groupBy("gram", "whole").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "start", "end")).alias("at")))
    # Grams whose runs differ: one run of each content goes on.
    split = checked_broadcast(contents.withColumn("n", of_gram).where("n > 1").groupBy("at.row")
                              .agg(F.collect_list(F.struct("at.start", "at.end", "whole")).alias("runs")))
    hashes = arrow_udf(suffixes_of, "array<array<bigint>>")(text_or_empty(text), F.col("runs"))
    singles = materialize(
        docs.select(row, text).join(split, "row")
        .select(F.explode(F.arrays_zip(F.col("runs.whole").alias("whole"), hashes.alias("suffixes"))).alias("r"))
        .select("r.whole", "r.suffixes"))
    same = Window.partitionBy("suffix")
    some = (singles.select("whole", F.posexplode("suffixes").alias("at", "suffix"))
            .select("whole", "at", F.min("whole").over(same).alias("a"), F.max("whole").over(same).alias("b"))
            .where("a != b").groupBy("whole").agg(F.collect_list("at").alias("some")))
    repeated = materialize(
        contents.where("copies > 1").select("whole", F.lit(None).cast("array<int>").alias("some"))
        .union(some.join(contents.where("copies = 1").select("whole"), "whole", "left_semi")))
    # A repeated run has every start from `start` to `end`, or only those at the distances in `some`.
    found = (runs.join(repeated, "whole").groupBy("row")
             .agg(F.collect_list(F.struct("start", "end", "some")).alias("found")))
    spans = checked_broadcast(found.select("row", arrow_udf(spans_of, SPANS)("found").alias("removed")))
    release(runs, contents, split, singles, repeated)
    return spans


def remove_repeated_passages(docs: DataFrame, text: str = "text", passage: int = PASSAGE_BYTES,
                             gram: int = GRAM_BYTES) -> DataFrame:
    """`docs` with clean_bytes and removed_spans.

    A byte goes if it lies in a string of `passage` bytes that starts anywhere else too,
    in the same text or another; all copies go, and overlapping ones count.  Texts are
    taken as UTF-8 bytes, so a cut may fall inside a character: `clean_bytes` is binary.
    `removed_spans` has (start, length) of each maximal removed run.  NULL texts are
    empty, every row stays, and input columns named like a result are replaced.  The
    input is read more than once and must be a stored table.
    """
    docs = stored(docs)
    found = repeated_spans(docs, text, passage, gram).toDF("__row", "__removed")
    joined = docs.withColumn("__row", row_place()).join(found, "__row", "left")
    removed = F.coalesce("__removed", F.array().cast(SPANS))
    clean = arrow_udf(_cut, "binary")(text_or_empty(text), removed)
    return put_columns(joined, {"clean_bytes": clean, "removed_spans": removed}).drop("__row", "__removed")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when passages of 400 bytes or more may stand only once."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    cut = remove_repeated_passages(docs)
    removed = F.aggregate("removed_spans", F.lit(0).cast("long"), lambda n, s: n + s["length"])
    return cut.select(
        "doc_id", (F.length("clean_bytes") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"), F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("clean_bytes", 256).alias("kept_sha256"))
