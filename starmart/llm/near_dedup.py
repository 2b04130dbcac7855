"""Near-duplicate documents: MinHash bands, odd sketches, and exact confirmation.

Each document's set of word shingles gives MinHash samples.  Bands of samples gather
candidates.  The samples are also folded into a parity bitmap, the odd sketch, in
which two documents differ in few bits only if they are very similar; that filters
candidates without their sets.  A second bitmap, of the parity of all shingles, never
differs in more bits than the sets do in shingles; it settles short texts that share a
passage, which samples alone can't tell apart.  What passes is confirmed on the full sets.

Documents with equal sets count as one from the start.  Within a band's group,
documents are first linked to one member; only pairs that are not connected by then
are compared, so a large group of copies does not produce all its pairs.

Shingle sets and bitmaps grow with the corpus and meet by merge joins at every size, so
no executor holds a whole table of them.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starmart.llm.components import connected_components
from starmart.llm.frames import put_columns, read_table, row_place, stored, text_or_empty
from starmart.llm.spans import SHINGLE_BATCH_BYTES, SpanHasher, TextBatch, mix, text_batches
from starmart.operators.joins import checked_broadcast, materialize, release

# Jaccard similarity in percent.
THRESHOLD = 80
# A pair at the threshold shares no band with a probability of 3 in 100,000.
BANDS, BAND_SAMPLES = 20, 4
SAMPLES = BANDS * BAND_SAMPLES
SKETCH_WORDS = 4
# Pairs at the threshold differ in 28 of the 256 bits on average, by 7 more or less, unrelated ones in 91.
MOST_DIFFERING = 56
# Links that a document gets to the leaders of its groups, the most alike first.
STAR_LINKS = 2
# Members of each group that those of other components are compared with before all are.
PIVOTS = 16
SIGNATURE = pa.struct([
    ("n_shingles", pa.int64()), ("set_key", pa.int64()), ("shingles", pa.list_(pa.int32())),
    ("bands", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64())), ("parity", pa.list_(pa.int64()))])
SIGNATURE_TYPE = ("struct<n_shingles:bigint,set_key:bigint,shingles:array<int>,"
                  "bands:array<bigint>,sketch:array<bigint>,parity:array<bigint>>")


def word_shingles(batch: TextBatch, size: int, hasher: SpanHasher | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of all shingles of each text, in no order.

    A text of fewer than `size` words has its whole word sequence as one shingle.
    """
    starts, ends, text = batch.words()
    words = (hasher or SpanHasher(batch.data)).hash(starts, ends)
    counts = np.bincount(text, minlength=len(batch))
    first = np.cumsum(counts) - counts
    last = max(len(words) - size + 1, 0)
    whole = np.flatnonzero(text[:last] == text[size - 1:]) if last else np.zeros(0, np.int64)
    hashes = words[whole]
    for k in range(1, size):
        hashes = mix(hashes) + words[whole + k]
    short = np.flatnonzero((counts > 0) & (counts < size))
    value = words[first[short]]
    for k in range(1, size - 1):
        more = counts[short] > k
        value[more] = mix(value[more]) + words[first[short[more]] + k]
    return (np.concatenate([text[whole], short]),
            np.concatenate([hashes, mix(value + counts[short].astype(np.uint64))]))


def shingle_sets(batch: TextBatch, size: int, hasher: SpanHasher | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of each text's distinct shingles, ordered by both."""
    owners, hashes = word_shingles(batch, size, hasher)
    order = np.lexsort((hashes, owners))
    owners, hashes = owners[order], hashes[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return owners[new], hashes[new]


def _signatures(batch: TextBatch, size: int) -> pa.Array:
    owners, hashes = shingle_sets(batch, size)
    n = len(batch)
    counts = np.bincount(owners, minlength=n)
    full = np.flatnonzero(counts)
    cuts = (np.cumsum(counts) - counts)[full]
    samples = np.zeros((SAMPLES, n), dtype=np.uint64)
    keys = np.zeros(n, dtype=np.uint64)
    if len(full):
        keys[full] = np.add.reduceat(mix(hashes), cuts) + mix(counts[full].astype(np.uint64))
        factors = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
        for k, factor in enumerate(factors):
            samples[k, full] = np.minimum.reduceat((hashes ^ (factor >> np.uint64(7))) * factor, cuts)
    bands = np.zeros((n, BANDS), dtype=np.uint64)
    for k in range(SAMPLES):
        at = k // BAND_SAMPLES
        bands[:, at] = mix(bands[:, at] + samples[k] + np.uint64(k + 1))
    sketch = np.zeros((n, SKETCH_WORDS), dtype=np.uint64)
    for k in range(SAMPLES):
        bit = mix(samples[k] + np.uint64(k + 1)) >> np.uint64(56)
        sketch[np.arange(n), (bit >> np.uint64(6)).astype(np.int64)] ^= np.uint64(1) << (bit & np.uint64(63))

    parity = np.zeros((n, SKETCH_WORDS), dtype=np.uint64)
    if len(full):
        bit = mix(hashes) >> np.uint64(56)
        flag, word = np.uint64(1) << (bit & np.uint64(63)), bit >> np.uint64(6)
        for w in range(SKETCH_WORDS):
            parity[full, w] = np.bitwise_xor.reduceat(np.where(word == w, flag, np.uint64(0)), cuts)

    def lists(values: np.ndarray, each: int) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(np.arange(n + 1) * each, pa.int32()), pa.array(values.ravel().view(np.int64)))

    ends = np.concatenate([[0], np.cumsum(counts)])
    shingles = pa.ListArray.from_arrays(
        pa.array(ends, pa.int32()), pa.array((hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)))
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(keys.view(np.int64)), shingles,
         lists(bands, BANDS), lists(sketch, SKETCH_WORDS), lists(parity, SKETCH_WORDS)], fields=list(SIGNATURE))


def signature(text: Column, shingle_words: int) -> Column:
    """Struct of n_shingles, set_key (equal for equal sets), shingles, bands, sketch and parity.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.
    """
    def signatures(texts: pa.Array) -> pa.Array:
        parts = [_signatures(b, shingle_words) for b in text_batches(texts, lower=True, most=SHINGLE_BATCH_BYTES)]
        return pa.concat_arrays(parts) if parts else pa.array([], SIGNATURE)

    return arrow_udf(signatures, SIGNATURE_TYPE)(text)


def _alike(a: str, b: str) -> Column:
    """Whether two rows may reach the threshold, by their sizes and bitmaps."""
    sizes = [F.col(f"{r}.n_shingles") for r in (a, b)]
    return ((sizes[0] * 100 >= sizes[1] * THRESHOLD) & (sizes[1] * 100 >= sizes[0] * THRESHOLD)
            & (_differing(a, b, "parity") * (100 + THRESHOLD) <= (sizes[0] + sizes[1]) * (100 - THRESHOLD))
            & (_differing(a, b, "sketch") <= MOST_DIFFERING))


def _differing(a: str, b: str, bitmap: str) -> Column:
    """Bits in which the bitmaps of two rows differ."""
    words = [F.bit_count(F.col(f"{a}.{bitmap}")[i].bitwiseXOR(F.col(f"{b}.{bitmap}")[i]))
             for i in range(SKETCH_WORDS)]
    return reduce(add, words)


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The (a, b) pairs whose full sets reach the threshold, stored."""
    named = checked_broadcast(pairs.select(F.col("a").alias("set_key")).union(pairs.select("b")).distinct())
    # Not stored: both joins read the same shuffle of the sets.
    needed = (sets.join(named, "set_key", "left_semi")
              .select("set_key", "shingles").dropDuplicates(["set_key"]))
    both = (pairs.join(needed.toDF("a", "of_a").hint("merge"), "a")
            .join(needed.toDF("b", "of_b").hint("merge"), "b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - shared
    links = materialize(both.where(shared * 100 >= union * THRESHOLD).select("a", "b"))
    release(named)
    return links


def similar_sets(signed: DataFrame) -> DataFrame:
    """(node, component) for every set_key of `signed` that is linked with another one."""
    one = materialize(signed.where("n_shingles > 0")
                      .select("set_key", "n_shingles", "bands", "sketch", "parity").dropDuplicates(["set_key"]))
    entries = one.select("set_key", F.explode("bands").alias("band"))
    # XOR with the band's own hash picks another leader in each of a document's groups.
    group = Window.partitionBy("band")
    groups = materialize(
        entries.withColumn("members", F.count(F.lit(1)).over(group))
        .withColumn("least", F.min(F.col("set_key").bitwiseXOR(F.col("band"))).over(group))
        .where("members > 1").select("set_key", "band", F.col("least").bitwiseXOR(F.col("band")).alias("leader")))
    to_leaders = groups.where("set_key != leader").select(F.col("set_key").alias("a"), F.col("leader").alias("b"))
    bitmaps = one.drop("bands").hint("merge")
    stars = materialize(
        to_leaders.distinct()
        .join(bitmaps.alias("l"), F.col("b") == F.col("l.set_key"))
        .join(bitmaps.alias("m"), (F.col("a") == F.col("m.set_key")) & _alike("m", "l"))
        .groupBy("a")
        .agg(F.sort_array(F.collect_list(F.struct(
            _differing("m", "l", "sketch").alias("bits"), "b"))).alias("near"))
        .select("a", F.explode(F.slice("near", 1, STAR_LINKS)).alias("near")).select("a", "near.b"))
    links = confirmed(stars, signed)
    release(stars)
    known = connected_components(links)
    # Components that still share groups are first linked through a few members each; the
    # comparison of all members across components after that misses no link.
    apart = _unconnected(groups, known, one)
    member = F.struct(F.xxhash64("set_key", "band").alias("order"), *apart.columns)
    pivots = (apart.groupBy("band", F.pmod("set_key", F.lit(PIVOTS)).alias("part"))
              .agg(F.min(member).alias("pivot")).select("pivot.*"))
    more = _across(apart, pivots, signed)
    if not more.isEmpty():
        links = links.union(more)
        known = connected_components(links)
        release(apart)
        apart = _unconnected(groups, known, one)
    first_shared = F.array_intersect("x.bands", "y.bands")[0] == F.col("x.band")
    once = (F.col("x.set_key") < F.col("y.set_key")) & first_shared
    more = _across(apart, apart, signed, once)
    release(apart, groups, one)
    return known if more.isEmpty() else connected_components(links.union(more))


def _unconnected(groups: DataFrame, known: DataFrame, one: DataFrame) -> DataFrame:
    """Members, with their component and signature, of groups that hold more than one component."""
    labelled = (groups.join(known.withColumnRenamed("node", "set_key"), "set_key", "left")
                .select("band", "set_key", F.coalesce("component", "set_key").alias("component")))
    mixed = checked_broadcast(
        labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low != high").select("band"))
    members = checked_broadcast(labelled.join(mixed, "band", "left_semi"))
    apart = materialize(one.join(members, "set_key"))
    release(mixed, members)
    return apart


def _across(members: DataFrame, others: DataFrame, sets: DataFrame, once: Column | None = None) -> DataFrame:
    """Links (a, b) between members of one group in different components, stored.

    `once` says which of the groups and orders a pair is found in makes it.
    """
    alike = (F.col("x.component") != F.col("y.component")) & _alike("x", "y")
    x, y = F.col("x.set_key"), F.col("y.set_key")
    pairs = materialize(
        members.alias("x").join(others.hint("merge").alias("y"), (F.col("x.band") == F.col("y.band"))
                                & (alike if once is None else alike & once))
        .select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).distinct())
    links = confirmed(pairs, sets)
    release(pairs)
    return links


def mark_near_duplicates(docs: DataFrame, shingle_words: int = 5, text: str = "text",
                         doc_id: str = "doc_id") -> DataFrame:
    """`docs` with n_shingles, component_id and kept.

    Documents are linked at a Jaccard similarity of 0.8 or more.  component_id is the
    smallest document id that links lead to, kept marks the document of that id.
    NULL, empty and wordless texts are linked with nothing.  A NULL id is never the
    smallest unless all are NULL.  Every row stays; input columns named like a result
    are replaced.
    """
    docs = stored(docs)
    signed = materialize(
        docs.select(row_place().alias("row"), F.col(doc_id).alias("id"),
                    signature(text_or_empty(text), shingle_words).alias("s"))
        .select("row", "id", "s.*"))
    sets = materialize(
        signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("lowest"))
        .join(similar_sets(signed).withColumnRenamed("node", "set_key"), "set_key", "left")
        .withColumn("component", F.coalesce("component", "set_key")))
    lowest = checked_broadcast(sets.groupBy("component").agg(F.min("lowest").alias("__component")))
    found = checked_broadcast(sets.join(lowest, "component").select("set_key", "__component"))
    marks = checked_broadcast(
        signed.select("row", "set_key", "n_shingles").join(found, "set_key", "left")
        .select(F.col("row").alias("__row"), F.col("n_shingles").alias("__n"), "__component"))
    release(signed, sets, lowest, found)
    joined = docs.withColumn("__row", row_place()).join(marks, "__row")
    component = F.coalesce("__component", F.col(doc_id))
    return put_columns(joined, {
        "n_shingles": F.col("__n"), "component_id": component,
        "kept": F.col(doc_id).eqNullSafe(component)}).drop("__row", "__n", "__component")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, on pairs of neighbouring words."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return mark_near_duplicates(docs, shingle_words=2).select(
        "doc_id", "n_shingles", "component_id", "kept")
