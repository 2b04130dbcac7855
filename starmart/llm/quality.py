"""Document quality from line frequency across documents and counts within a text.

Lines that stand in a large share of one host's texts are menus, notices and templates.
They are removed, and a document that loses most of its text with them is rejected.
Copies of a text count once, so that its lines don't become frequent by them.
Counts within the text reject very short and very repetitive documents first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starmart.llm.frames import put_columns, read_table, text_or_empty
from starmart.llm.spans import SpanHasher, TextBatch, mix, text_batches
from starmart.operators.joins import materialize

# A line in more than this share of one host's different texts is boilerplate,
MAX_SHARE = 0.05
# unless it stands in this many of them or fewer.
MAX_DOCUMENTS = 5
# A document is depleted when less than this share of its characters is left.
LEAST_LEFT = 0.3
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Mask of keys that occur more than once."""
    _, at, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[at] > 1


def count_batch(batch: TextBatch) -> list[np.ndarray]:
    """The columns of COUNTS for each text of a batch."""
    data, n = batch.data, len(batch)
    hasher = SpanHasher(data)
    starts, ends, text = batch.words()
    space = (data == 32) | ((data >= 9) & (data <= 13))
    n_words = np.bincount(text, minlength=n)
    symbols = np.isin(data, np.frombuffer(b"#*$%&|<>", dtype=np.uint8))

    line_ends = np.flatnonzero(data == 10)
    line_starts = np.concatenate([[0], line_ends[:-1] + 1])
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    owner = np.searchsorted(batch.ends, line_starts)
    lines = hasher.hash(line_starts, line_ends) + mix(owner.astype(np.uint64) + np.uint64(1))
    _, first = np.unique(lines, return_index=True)
    n_lines = np.bincount(owner, minlength=n) - np.bincount(owner[first], minlength=n)

    repeated = np.zeros(len(starts) + 1, dtype=np.int64)
    if len(starts) > 2:
        words = hasher.hash(starts, ends)
        windows = words[:-2] + mix(words[1:-1]) + mix(mix(words[2:]))
        whole = np.flatnonzero(text[:-2] == text[2:])
        keys = windows[whole] + mix(text[whole].astype(np.uint64) + np.uint64(1))
        found = whole[_repeated(keys)]
        np.add.at(repeated, found, 1)
        np.add.at(repeated, found + 3, -1)
    inside = np.cumsum(repeated)[:-1] > 0
    return [n_words, batch.count(~space & ((data & 0xC0) != 0x80)), batch.count(symbols),
            n_lines, np.bincount(text[inside], minlength=n)]


def text_counts(texts: pa.Array) -> pa.Array:
    """Words, their code points, symbols, repeated lines and words in repeated 3-word windows."""
    parts = [count_batch(b) for b in text_batches(texts)]
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [[]] * len(COUNTS)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], COUNTS)


def normalized_line(line: Column) -> Column:
    """The line in lower case, numbers as one sign and white space trimmed to single spaces."""
    return F.trim(F.regexp_replace(F.lower(line), r"[\s\d]+", " "))


def _lines(text: str) -> Column:
    return F.split(text_or_empty(text), "\n")


def frequent_lines(docs: DataFrame, host: str, text: str, max_documents: int,
                   max_share: float) -> DataFrame:
    """Hashes (`line_key`) of lines frequent in the different texts of one host.

    They stand in more than `max_documents` and more than the share `max_share` of
    them.  Texts of equal normalized lines count as one, and a text counts once per
    line.  Counts are combined before the shuffle, so a line of any frequency costs
    one row per task.
    """
    keys = F.array_distinct(F.transform(_lines(text), lambda l: _line_key(F.col(host), l)))
    texts = (docs.select(F.xxhash64(host).alias("host_key"), keys.alias("keys"))
             .groupBy("host_key", F.xxhash64("keys").alias("text_key")).agg(F.first("keys").alias("keys")))
    # The NULL key stands in every text and so counts the texts of a host.
    every = F.array_append("keys", F.lit(None).cast("long"))
    counts = materialize(texts.select("host_key", F.explode(every).alias("line_key"))
                         .groupBy("host_key", "line_key").agg(F.count(F.lit(1)).alias("documents"))
                         .where((F.col("documents") > max_documents) | F.col("line_key").isNull()))
    hosts = counts.where("line_key IS NULL").select("host_key", F.col("documents").alias("texts"))
    return (counts.where("line_key IS NOT NULL").join(hosts, "host_key")
            .where(F.col("documents") > F.col("texts") * max_share).select("line_key"))


def _line_key(host: Column, line: Column) -> Column:
    return F.xxhash64(host, normalized_line(line))


def judge_quality(docs: DataFrame, host: str = "source", text: str = "text",
                  max_documents: int = MAX_DOCUMENTS, least_left: float = LEAST_LEFT,
                  max_share: float = MAX_SHARE) -> DataFrame:
    """`docs` without `text`, with clean_text, left, the COUNTS columns, base_failed and kept.

    `clean_text` is the text without frequent lines (see `frequent_lines`), `left` the
    share of its characters that stayed (1 for an empty text).  base_failed: fewer than 50 words,
    or over half of them in repeated 3-word windows.  kept: neither base_failed nor
    depleted.  NULL texts are empty, a NULL host is a host of its own, every row
    stays, and input columns named like a result are replaced.
    """
    frequent = materialize(frequent_lines(docs, host, text, max_documents, max_share))
    results = {"clean_text", "left", "base_failed", "kept", *COUNTS}
    others = [c for c in docs.columns if c != text and c.lower() not in results]
    counts = arrow_udf(text_counts, f"struct<{','.join(f'{c}:bigint' for c in COUNTS)}>")
    rows = docs.select(
        F.monotonically_increasing_id().alias("__row"),
        F.struct(F.lit(0).alias("__none"), *[F.col(f"`{c}`") for c in others]).alias("__others"),
        counts(text_or_empty(text)).alias("__counts"),
        F.col(host).alias("__host"), F.col(text).alias("__text"))
    lines = rows.select("__row", "__others", "__counts", "__host",
                        F.posexplode(_lines("__text")).alias("__at", "__line"))
    marked = (lines.withColumn("line_key", _line_key(F.col("__host"), F.col("__line")))
              .join(frequent.withColumn("__frequent", F.lit(True)), "line_key", "left"))
    size = F.length("__line")
    stays = F.col("__frequent").isNull()
    judged = marked.groupBy("__row").agg(
        F.first("__others").alias("__others"), F.first("__counts").alias("__counts"),
        F.sum(size).alias("__all"), F.sum(F.when(stays, size).otherwise(0)).alias("__stayed"),
        F.array_sort(F.collect_list(F.when(stays, F.struct("__at", "__line")))).alias("__lines"))
    left = F.when(F.col("__all") > 0, F.col("__stayed") / F.col("__all")).otherwise(1.0)
    words, repeats = F.col("__counts.n_words"), F.col("__counts.n_repeat_words")
    failed = (words < 50) | (repeats * 100 > words * 50)
    return judged.select(
        *[F.col(f"__others.`{c}`") for c in others],
        F.array_join(F.col("__lines.__line"), "\n").alias("clean_text"), left.alias("left"),
        *[F.col(f"__counts.{c}") for c in COUNTS], failed.alias("base_failed"),
        (~failed & (left >= least_left)).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return judge_quality(docs).select("doc_id", *COUNTS, "base_failed", "kept", "left")
