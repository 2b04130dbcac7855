"""Compress vectors to short codes: a small codebook for each part of the vector.

Codebooks are fitted in rounds over all vectors: every part goes to its nearest entry,
then entries become the means of their parts.  All numbers are integers, so the result
doesn't depend on how Spark splits the vectors.

The nearest entry is found in a GNAT, a tree over the entries.  A node has a few split
points, each with the entries near it, and knows how far each split point is from the
others' entries.  The distance of a query to one split point thus rules out other
subtrees whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starmart.llm.frames import put_columns, read_table
from starmart.operators.joins import checked_broadcast, materialize

PARTS, ENTRIES, ROUNDS = 8, 16, 6
# Components become whole numbers of this many steps.
STEPS = 4096
# Larger components would overflow squared distances.
LARGEST = float(1 << 15)
SPLIT_POINTS = 4
# Relative margin that covers the rounding of square roots.
MARGIN = 1e-9


def squared_distance(points: np.ndarray, entry: np.ndarray) -> np.ndarray:
    return ((points - entry) ** 2).sum(axis=1)


class EntryTree:
    """A GNAT over numbered entries; finds the nearest, and of equally near ones the lowest number."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray):
        chosen = [0]
        while len(chosen) < min(SPLIT_POINTS, len(entries)):
            # The next split point is the entry farthest from all others.
            nearest = np.min([squared_distance(entries, entries[c]) for c in chosen], axis=0)
            nearest[chosen] = -1
            chosen.append(int(nearest.argmax()))
        self.splits, self.numbers = entries[chosen], numbers[chosen]
        apart = np.array([squared_distance(entries, s) for s in self.splits])
        owner = apart.argmin(axis=0)
        owner[chosen] = np.arange(len(chosen))
        distance = np.sqrt(apart)
        groups = [owner == j for j in range(len(chosen))]
        self.least = np.array([[d[g].min() for g in groups] for d in distance]) * (1 - MARGIN)
        self.most = np.array([[d[g].max() for g in groups] for d in distance]) * (1 + MARGIN)
        rest = np.ones(len(entries), dtype=bool)
        rest[chosen] = False
        self.children = [EntryTree(entries[g & rest], numbers[g & rest]) if (g & rest).any() else None
                         for g in groups]

    def search(self, points: np.ndarray, rows: np.ndarray, best: np.ndarray, number: np.ndarray) -> None:
        """Lower `best`, the squared distances, and `number` for the points of `rows`."""
        open_ = np.ones((len(self.splits), len(rows)), dtype=bool)
        for i, split in enumerate(self.splits):
            asked = np.flatnonzero(open_[i])
            at = rows[asked]
            found = squared_distance(points[at], split)
            # Ties are settled on whole numbers.
            nearer = (found < best[at]) | ((found == best[at]) & (self.numbers[i] < number[at]))
            best[at[nearer]], number[at[nearer]] = found[nearer], self.numbers[i]
            distance, radius = np.sqrt(found), np.sqrt(best[at]) * (1 + MARGIN)
            for j in range(len(self.splits)):
                # A subtree goes only if all of it is farther than the best, not as far.
                out = ((distance * (1 - MARGIN) - self.most[i, j] > radius)
                       | (self.least[i, j] - distance * (1 + MARGIN) > radius))
                open_[j, asked[out]] = False
        for child, asked in zip(self.children, open_):
            if child and asked.any():
                child.search(points, rows[asked], best, number)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of the nearest entry, squared distance) of each point."""
        best = np.full(len(points), np.iinfo(np.int64).max)
        number = np.full(len(points), np.iinfo(np.int64).max)
        self.search(points, np.arange(len(points)), best, number)
        return number, best


class Codebooks:
    """Entries by part, entry and position."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.trees = [EntryTree(part, np.arange(len(part))) for part in entries]

    def assign(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(points, entry numbers, squared distances) by part."""
        points = whole_numbers(vectors, len(self.entries))
        found = [tree.nearest(part) for tree, part in zip(self.trees, points)]
        return points, np.array([n for n, _ in found]), np.array([d for _, d in found])

    def sums(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many parts each entry has, and their sums, over a task's vectors."""
        count, total = np.zeros(self.entries.shape[:2], dtype=np.int64), np.zeros_like(self.entries)
        for batch in batches:
            points, numbers, _ = self.assign(batch[0])
            for p, (part, own) in enumerate(zip(points, numbers)):
                np.add.at(count[p], own, 1)
                np.add.at(total[p], own, part)
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(count[part, entry]),
             pa.array(list(total[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])

    def codes(self, vectors: pa.Array) -> pa.Array:
        """Code and error of each vector."""
        _, numbers, errors = self.assign(vectors)
        digits = numbers.T.astype(np.uint8).tobytes().hex().encode()
        ends = np.arange(len(vectors) + 1, dtype=np.int32) * (2 * len(self.entries))
        code = pa.StringArray.from_buffers(len(vectors), pa.py_buffer(ends), pa.py_buffer(digits))
        return pa.StructArray.from_arrays([code, pa.array(errors.sum(axis=0))], ["code", "error"])

    def sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def whole_numbers(vectors: pa.Array, parts: int) -> np.ndarray:
    """Components as whole numbers, by part, vector and position."""
    values = np.floor(pc.list_flatten(vectors).to_numpy().astype(np.float64) * STEPS).astype(np.int64)
    return values.reshape(len(vectors), parts, -1).transpose(1, 0, 2)


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite: Callable[[Column], Column] = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def fit_codebooks(df: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                  vector: str = "embedding", vec_id: str = "vec_id") -> Codebooks | None:
    """Codebooks of `df`'s vectors; None without a usable vector.

    The vectors of the smallest ids are the first entries, fewer if there are fewer
    vectors.  Each round is one pass that gives a row per entry and task; only the
    codebooks reach the driver.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has two digits a part, so a codebook has 1 to 256 entries")
    vectors = df.where(usable(vector))
    first = vectors.orderBy(vec_id, vector).limit(entries).select(vector).toArrow()
    if not first.num_rows:
        return None
    books = Codebooks(whole_numbers(first[0].combine_chunks(), parts))
    for _ in range(rounds):
        found = (vectors.select(vector)
                 .mapInArrow(books.sums, "part long, entry long, n long, sums array<long>")
                 .select("part", "entry", "n", F.posexplode("sums").alias("at", "sum"))
                 .groupBy("part", "entry", "at").agg(F.sum("sum").alias("sum"), F.sum("n").alias("n")).toArrow())
        part, entry, at, total, n = (c.to_numpy() for c in found.columns)
        moved = books.entries.copy()
        moved[part, entry, at] = total // n
        books = Codebooks(moved)
    return books


def encode_vectors(df: DataFrame, books: Codebooks, vector: str = "embedding") -> DataFrame:
    """Rows of `df` with a usable vector, with `code` and `error`.

    `code` has two hex digits for each part's nearest entry, `error` is the squared
    distance to those entries.  Input columns of these names are replaced.
    """
    codes = arrow_udf(books.codes, "struct<code:string,error:bigint>")
    coded = df.where(usable(vector)).withColumn("__coded", codes(vector))
    return put_columns(coded, {c: F.col(f"__coded.{c}") for c in ("code", "error")}).drop("__coded")


def compress_vectors(df: DataFrame, vector: str = "embedding", vec_id: str = "vec_id",
                     label: str = "label") -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) of every usable vector.

    `label_error` adds up the errors of all vectors of the same label; those without a
    label count as one.  NULL vectors and those with NULL or non-finite components are
    left out.  Vectors must have one length, a multiple of the number of parts, and
    components below 32,768.  Repeated rows stay; an empty table gives no rows.
    """
    plain = df.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("embedding"), F.col(label).alias("label"))
    books = fit_codebooks(plain)
    if books is None:
        return plain.limit(0).select(
            "vec_id", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"),
            F.lit(0).cast("long").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    coded = materialize(encode_vectors(plain, books).drop("embedding"))
    by_label = checked_broadcast(coded.groupBy(F.col("label").alias("__label")).agg(F.sum("error").alias("label_error")))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("__label")))
            .select("vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256")))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, with their errors."""
    return compress_vectors(read_table(spark, folder, "embeddings"))
