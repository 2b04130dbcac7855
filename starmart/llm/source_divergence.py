"""How far the vocabulary of each source departs from other sources of its language.

CountVectorizer turns every document into an exact sparse vector of term counts.  Terms
carry their language, so one vectorizer keeps a whole vocabulary per language: all
terms of at least a few documents, however many.  The vectors are summed per source.

Sources are compared on smoothed term shares over all kept terms.  Most terms are
missing in most sources, where the share is the same for all of them, so only terms
that one of two sources has are evaluated; the rest is one product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.frames import read_table, text_or_empty
from starmart.operators.joins import materialize, release

LEAST_DOCUMENTS = 3
# Terms that a source uses more than its language does, at most so many.
TERMS_SHOWN = 200
# Shares are whole numbers of this many parts.
SCALE = 1_000_000_000
# Letters stay, A-Z in lower case, and so do all non-ASCII characters; the rest parts terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
# Texts are split into terms together up to about this many bytes.
TEXT_AT_ONCE = 2 << 20
# Shares that are compared at once in a task.
CELLS_AT_ONCE = 1 << 20


def marked_terms(texts: pa.Array, langs: pa.Array) -> pa.ListArray:
    """The terms of each text, in order, each with the text's language before it.

    A zero byte parts the two; terms never have one.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    words = pa.Array.from_buffers(pa.large_string(), len(texts), [
        None, offsets, pa.py_buffer((data.to_pybytes() if data else b"").translate(TERM_BYTES))], offset=texts.offset)
    parts = pc.ascii_split_whitespace(words)
    rows, terms = pc.list_parent_indices(parts), pc.list_flatten(parts)
    real = pc.not_equal(terms, "")
    rows, terms = rows.filter(real), terms.filter(real)
    marked = pc.binary_join_element_wise(langs.cast(pa.large_string()).take(rows), terms, pa.scalar("\0", pa.large_string()))
    ends = np.concatenate([[0], np.cumsum(np.bincount(rows.to_numpy(), minlength=len(texts)))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), marked.cast(pa.string()))


def text_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """`batch` cut where its texts, the first column, pass TEXT_AT_ONCE bytes together."""
    part = np.cumsum(pc.binary_length(batch[0]).to_numpy().astype(np.int64)) // TEXT_AT_ONCE
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    return (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


def document_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(source, terms): the marked terms of each text."""
    for part in chain.from_iterable(map(text_slices, batches)):
        yield pa.RecordBatch.from_arrays([part["source"], marked_terms(part[0], part[1])], ["source", "terms"])


def document_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(name, documents): how many texts of a slice have each marked term."""
    for part in chain.from_iterable(map(text_slices, batches)):
        lists = marked_terms(part[0], part[1])
        coded = pc.list_flatten(lists).dictionary_encode()
        size = max(len(coded.dictionary), 1)
        cells = np.sort(pc.list_parent_indices(lists).to_numpy().astype(np.int64) * size + coded.indices.to_numpy())
        once = cells[np.diff(cells, prepend=-1) > 0] % size
        documents = np.bincount(once, minlength=len(coded.dictionary))
        yield pa.RecordBatch.from_arrays([coded.dictionary, pa.array(documents)], ["name", "documents"])


def as_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each batch as one list."""
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch[0])], ["terms"])


def term_counts(docs: DataFrame, least_documents: int) -> DataFrame:
    """(lang, term, source, n): how often each source of a language has each kept term.

    `docs` has text, lang and source without NULLs.
    """
    spark = docs.sparkSession
    # The vectorizer counts documents too, but holds and sends a Java object for each term of
    # each task, most of which stand in one document; so it only gets the terms to keep.
    kept = materialize(
        docs.select("text", "lang").mapInArrow(document_counts, "name string, documents long")
        .groupBy("name").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least_documents))
    # It needs a term to keep, so it also gets the empty one.
    lists = kept.select("name").mapInArrow(as_lists, "terms array<string>").union(
        spark.range(1).select(F.array(F.lit(""))))
    model = CountVectorizer(inputCol="terms", outputCol="vector", minDF=1, vocabSize=2 ** 31 - 1).fit(lists)
    vector = F.unwrap_udt("vector")
    # Each term as a document of its own shows its place in the vectors.
    places = model.transform(kept.select("name", F.array("name").alias("terms")))
    vocabulary = places.select(
        vector["indices"][0].alias("at"), F.substring_index("name", "\0", -1).alias("term"),
        F.regexp_replace("name", "\0[^\0]*$", "").alias("lang"))
    vectors = model.transform(docs.select("text", "lang", "source").mapInArrow(
        document_terms, "source string, terms array<string>"))
    cells = F.arrays_zip(vector["indices"].alias("at"), vector["values"].alias("n"))
    sums = (vectors.select("source", F.inline(cells))
            .groupBy("source", "at").agg(F.sum(F.col("n").cast("long")).alias("n")))
    return sums.join(vocabulary, "at").select("lang", "term", "source", "n")


def share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term that occurs `n` times, in whole parts from 1 on.

    Decimal arithmetic keeps it exact for any corpus size.
    """
    return F.call_function("div", (n + 1).cast("decimal(19,0)") * SCALE, total + terms) + 1


def departure(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / q)"""
    return F.call_function("div", (p - q) * (p - q), q)


def _departures(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


class PairSums:
    """What the terms that sources have add to the comparison of each two sources."""

    def __init__(self, groups: dict[str, tuple[list[str], list[int]]]):
        """`groups` has the sources of each language and their shares of a missing term."""
        self.groups = groups

    def of_terms(self, lists: pa.Array, missing: np.ndarray) -> np.ndarray:
        """Sums over terms, given as lists of (source number, share); [a, b] compares a with b."""
        rows, cells = pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists)
        source, own = (pc.struct_field(cells, i).to_numpy() for i in range(2))
        matrix = np.tile(missing, (len(lists), 1))
        matrix[rows, source] = own
        sums = np.zeros((len(missing), len(missing)), dtype=np.int64)
        at_once = max(CELLS_AT_ONCE // len(missing), 1)
        for i in range(0, len(rows), at_once):
            part = slice(i, i + at_once)
            a, p, others = source[part], own[part, None], matrix[rows[part]]
            none = missing[a, None]
            # A term of a source, against all sources; then all sources without it, against this one.
            np.add.at(sums, a, _departures(p, others) - _departures(none, others))
            np.add.at(sums.T, a, _departures(missing, p) - _departures(missing, none))
        return sums

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch["lang"]
            for lang in langs.unique().to_pylist():
                missing = np.array(self.groups[lang][1], dtype=np.int64)
                lists = batch["shares"].filter(pc.equal(langs, lang))
                at_once = max(CELLS_AT_ONCE // len(missing), 1)
                for i in range(0, len(lists), at_once):
                    totals[lang] = totals.get(lang, 0) + self.of_terms(lists.slice(i, at_once), missing)
        for lang, sums in totals.items():
            names = pa.array(self.groups[lang][0], pa.string())
            a, b = np.nonzero(sums)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(lang, pa.string()), len(a)), names.take(pa.array(a)),
                 names.take(pa.array(b)), pa.array(sums[a, b])], ["lang", "source", "item", "value"])


def compare_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS,
                    terms_shown: int = TERMS_SHOWN) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part `pair` lists all other sources of the language by how far the source's term
    shares depart from theirs, part `term` the terms that the source uses more than its
    language does.  Values are whole numbers, ranks start at 1 with the highest, and ties
    go by the item.  NULL text, lang and source count as empty; repeated rows count each;
    other columns are ignored; an empty table gives no rows.

    The vocabulary passes through the driver, where CountVectorizer builds it; so do the names of
    the sources, of which the result holds every pair.
    """
    docs = docs.select(*[text_or_empty(c).alias(c) for c in ("text", "lang", "source")])
    counts = materialize(term_counts(docs, least_documents))
    kept = counts.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("all"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = materialize(
        docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
        .join(kept, "lang", "left").fillna(0)
        .withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
        .withColumn("missing", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms")))))
    shares = materialize(
        counts.join(groups, ["lang", "source"])
        .groupBy("lang", "term", "terms", "all")
        .agg(F.sum("n").alias("n"), F.collect_list(F.struct(
            "number", share(F.col("n"), F.col("total"), F.col("terms")).alias("share"), "source")).alias("shares")))

    release(counts)

    listed: dict[str, tuple[list, list]] = {}
    for row in groups.where("terms > 0").orderBy("lang", "number").select("lang", "source", "missing").collect():
        names, missing = listed.setdefault(row.lang, ([], []))
        names.append(row.source)
        missing.append(row.missing)
    present = shares.select("lang", "shares").mapInArrow(
        PairSums(listed), "lang string, source string, item string, value long")
    a, b = groups.alias("a"), groups.alias("b")
    absent = (a.join(b, (F.col("a.lang") == F.col("b.lang")) & (F.col("a.source") != F.col("b.source")))
              .select("a.lang", "a.source", F.col("b.source").alias("item"), F.coalesce(
                  departure(F.col("a.missing"), F.col("b.missing")) * F.col("a.terms"), F.lit(0)).alias("value")))
    pairs = (present.where("source != item").union(absent).groupBy("lang", "source", "item")
             .agg(F.sum("value").alias("value")))
    terms = (shares.select("lang", "term", share(F.col("n"), F.col("all"), F.col("terms")).alias("q"),
                           F.inline("shares"))
             .where(F.col("share") > F.col("q"))
             .select("lang", "source", F.col("term").alias("item"), departure(F.col("share"), F.col("q")).alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).withColumn("rank", F.row_number().over(order)).select(*columns)
            .union(terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= terms_shown)
                   .withColumn("part", F.lit("term")).select(*columns)))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How every source of the documents departs from the other sources of its languages."""
    return compare_sources(read_table(spark, folder, "documents"))
