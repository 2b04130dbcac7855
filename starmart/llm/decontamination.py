"""Benchmark decontamination: find test questions and answers inside documents.

Benchmark texts are normalised into words and cut into windows of consecutive words.
One Aho-Corasick automaton over all windows reads each document once, a letter for each
word; the words it hits are mapped back to character offsets of the original text.  A large benchmark is
worked off in blocks, one automaton after the other.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starmart.llm.frames import put_columns, read_table, row_place, stored
from starmart.operators.joins import materialize

WINDOW_WORDS = 10
# Benchmark text that one automaton holds; a larger benchmark takes several.
AUTOMATON_BYTES = 4 << 20
# Letters A-Z in lower case, digits and all non-ASCII characters stay; the rest parts words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))
WORD = re.compile(rb"[^ ]+")
# Letters that stand for words in the automaton.  It searches the followers of a state one by
# one, so they must stay few however many words the benchmark has.
LETTERS = string.ascii_letters + string.digits
UNKNOWN_WORD = " "
HITS = "struct<n_words:bigint,hits:array<struct<start:int,end:int>>,items:array<string>>"


def normalized(text: str) -> bytes:
    """The text's bytes with words in lower case and spaces for everything between them."""
    return text.encode().translate(WORD_BYTES)


class WindowFinder:
    """An automaton over word windows; built in each task from the benchmark texts.

    Several words share a letter, so what the automaton finds is compared word by word.
    """

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.items, self.window = items, window
        self.automaton = None

    def __getstate__(self):
        return self.__dict__ | {"automaton": None}

    def _build(self) -> None:
        self.letters: dict[bytes, str] = {}
        self.owners: dict[bytes, list[str]] = {}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for item, text in self.items:
            words = normalized(text).split()
            spelled = "".join(self.letters.setdefault(w, LETTERS[len(self.letters) % len(LETTERS)])
                              for w in words)
            size = min(self.window, len(words))
            for i in range(len(words) - size + 1 if size else 0):
                self.automaton.add_word(spelled[i:i + size])
                owners = self.owners.setdefault(b" ".join(words[i:i + size]), [])
                if owners[-1:] != [item]:
                    owners.append(item)
        if self.owners:
            self.automaton.make_automaton()

    def find(self, text: str) -> tuple[int, list[tuple[int, int]], list[str]]:
        """(number of words, character span of each hit word, items that occur)."""
        if self.automaton is None:
            self._build()
        data = normalized(text)
        words = data.split()
        if not words or not len(self.automaton):
            return len(words), [], []
        spelled = "".join(map(self.letters.get, words, repeat(UNKNOWN_WORD)))
        hit, items = np.zeros(len(words) + 1, dtype=np.int64), set()
        for last, size in self.automaton.iter(spelled):
            owners = self.owners.get(b" ".join(words[last - size + 1:last + 1]))
            if owners:
                hit[last - size + 1] += 1
                hit[last + 1] -= 1
                items.update(owners)
        if not items:
            return len(words), [], []
        bytes_ = np.array([m.span() for m in WORD.finditer(data)])[np.cumsum(hit)[:-1] > 0]
        # Offsets in characters: bytes that continue a character don't count.
        source = np.frombuffer(data, dtype=np.uint8)
        characters = np.concatenate([[0], np.cumsum((source & 0xC0) != 0x80)])
        return len(words), [tuple(s) for s in characters[bytes_].tolist()], sorted(items)


def _benchmark_blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's (item, text) pairs in blocks of bounded size; one block at least."""
    rows = benchmark.select(F.col(item).cast("string"), text).where(F.col(text).isNotNull())
    block, size = [], 0
    for name, content in rows.toLocalIterator():
        if block and size + len(content) > AUTOMATON_BYTES:
            yield block
            block, size = [], 0
        block.append((name, content))
        size += len(content)
    yield block


def _finding(finder: WindowFinder):
    """The finder as a column function."""
    kind = pa.struct([("n_words", pa.int64()),
                      ("hits", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                      ("items", pa.list_(pa.string()))])

    @arrow_udf(HITS)
    def find(texts: pa.Array) -> pa.Array:
        rows = (finder.find(t.as_py() or "") for t in texts)
        return pa.array([{"n_words": n, "hits": [{"start": a, "end": b} for a, b in hits],
                          "items": ids} for n, hits, ids in rows], kind)

    return find


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                        text: str = "text", item: str = "item_id") -> DataFrame:
    """`docs` with n_words, hits and items.

    A window is `window` consecutive words of a benchmark text; a shorter text is one
    window.  `hits` has the character span (start, end) of every document word inside
    an occurrence of a window, in order; `items` the ids, as text, of the benchmark
    rows that occur, sorted.  NULL or wordless documents have no words and no hits,
    wordless benchmark rows occur nowhere.  Every document row stays; input columns
    named like a result are replaced.  A benchmark of several blocks takes one pass over
    `docs` for each.
    """
    blocks = _benchmark_blocks(benchmark, item, text)
    first, second = next(blocks), next(blocks, None)

    def scan(items: list[tuple[str, str]]):
        return _finding(WindowFinder(items, window))(F.col(text)).alias("__found")

    if second is None:
        return put_columns(docs.select("*", scan(first)), {
            c: F.col(f"__found.{c}") for c in ("n_words", "hits", "items")}).drop("__found")

    docs = stored(docs)
    row = row_place().alias("__row")
    # Each block's hits are stored before the next automaton is built.
    parts = [materialize(docs.select(row, scan(block)).where(F.size("__found.hits") > 0)
                         .select("__row", "__found.hits", "__found.items"))
             for block in chain([first, second], blocks)]

    def merged(field: str):
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(field)))).alias(f"__{field}")

    found = reduce(DataFrame.union, parts).groupBy("__row").agg(merged("hits"), merged("items"))
    # Without benchmark texts a scan only counts words.
    joined = docs.select("*", row, scan([])).join(found, "__row", "left")
    return put_columns(joined, {
        "n_words": F.col("__found.n_words"),
        "hits": F.coalesce("__hits", "__found.hits"), "items": F.coalesce("__items", "__found.items"),
    }).drop("__row", "__found", "__hits", "__items")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))
