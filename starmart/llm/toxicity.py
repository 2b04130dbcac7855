"""Toxicity classifier that does not hold group names against a text.

A logistic regression scores hashed words and word beginnings.  In training, group
names in labelled texts are swapped for other group names, and differences between
the score of a text and of its swapped copy are penalised.  The weights of group
names are thus pulled together, and neutral mentions stop raising scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starmart.llm.frames import put_columns, read_table
from starmart.llm.spans import SpanHasher, TextBatch, text_batches

# Names of groups that are swapped for each other, by kind.
GROUP_TERMS = [
    ["women", "men", "girls", "boys"],
    ["woman", "man", "girl", "boy"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["black", "white", "asian", "latino", "african", "european"],
    ["gay", "lesbian", "straight", "bisexual", "transgender"],
    ["immigrant", "refugee", "foreigner", "citizen"],
    ["immigrants", "refugees", "foreigners", "citizens"],
    ["disabled", "deaf", "blind", "elderly", "young"],
]
FEATURE_BITS = 20
# Bytes of a word's beginning that are features of their own.
BEGINNINGS = (4, 5, 6)
# Labelled texts that training reads: this many of each class, chosen by a hash of their ids.
TRAINING_TEXTS = 3000
# A feature must stand in so many training texts.
LEAST_TEXTS = 5
FIT_STEPS = 150


def features(batch: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature) pairs of a lower-case batch, each pair once, sorted.

    Features are words without outer ASCII punctuation and their first few bytes.
    """
    data = batch.data
    letter = np.zeros(len(data) + 1, dtype=np.int8)
    letter[1:] = (data >= 128) | ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57))
    turns = np.diff(letter)
    starts, ends = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
    text = np.searchsorted(batch.ends, starts).astype(np.uint64)
    hasher = SpanHasher(data)
    found = [hasher.hash(starts, ends) >> np.uint64(64 - FEATURE_BITS)]
    owners = [text]
    for size in BEGINNINGS:
        long = ends - starts >= size
        # Another bit pattern than for a whole word of the same bytes.
        found.append(~hasher.hash(starts[long], starts[long] + size) >> np.uint64(64 - FEATURE_BITS))
        owners.append(text[long])
    pairs = np.unique((np.concatenate(owners) << np.uint64(FEATURE_BITS)) | np.concatenate(found))
    return (pairs >> np.uint64(FEATURE_BITS)).astype(np.int64), \
        (pairs & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64)


def _text_features(texts: pa.Array) -> pa.Array:
    """Feature list of each text."""
    lists = []
    for batch in text_batches(texts, lower=True):
        text, feature = features(batch)
        ends = np.searchsorted(text, np.arange(1, len(batch)))
        lists.extend(np.split(feature.astype(np.int32), ends))
    return pa.array(lists, pa.list_(pa.int32()))


def _term_features() -> list[list[np.ndarray]]:
    return [[features(TextBatch([t.encode()]))[1] for t in kind] for kind in GROUP_TERMS]


class ToxicityModel:
    """Weights by feature; scores are probabilities of label 1."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def score_batch(self, batch: TextBatch) -> np.ndarray:
        text, feature = features(batch)
        sums = np.bincount(text, weights=self.weights[feature], minlength=len(batch))
        return 1 / (1 + np.exp(-np.clip(sums + self.bias, -40, 40)))

    def score(self, text: Column) -> Column:
        """Score column of a text column; a NULL text scores like an empty one."""
        def scores(texts: pa.Array) -> pa.Array:
            parts = [self.score_batch(b) for b in text_batches(texts, lower=True)]
            return pa.array(np.concatenate(parts) if parts else [], pa.float64())

        return arrow_udf(scores, "double")(text)


def counterfactual_pairs(rows: list[np.ndarray]) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """(row, features swapped out, features swapped in) for each group name in a row.

    Every name found is swapped for every other name of its kind.
    """
    kinds = _term_features()
    pairs = []
    for number, row in enumerate(rows):
        for kind in kinds:
            for out in kind:
                if np.isin(out, row, assume_unique=True).all():
                    pairs.extend((number, out, into) for into in kind if into is not out)
    return pairs


def fit_model(rows: list[np.ndarray], labels: np.ndarray, swap_penalty: float = 10.0,
              weight_penalty: float = 1e-3) -> ToxicityModel:
    """Logistic regression with a penalty on score changes from swapped group names.

    The classes weigh the same.  With one class only, or no rows, every text gets the
    share of label 1 (0 without rows).
    """
    labels = np.asarray(labels, dtype=float)
    weights = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
    if not len(labels) or labels.min() == labels.max():
        share = labels.mean() if len(labels) else 0.0
        return ToxicityModel(weights, 40.0 if share == 1 else -40.0)
    sizes = np.fromiter(map(len, rows), dtype=np.int64, count=len(rows))
    owner, feature = np.repeat(np.arange(len(rows)), sizes), np.concatenate(rows)
    common = np.bincount(feature, minlength=1 << FEATURE_BITS) >= LEAST_TEXTS
    kept = np.flatnonzero(common)
    place = np.full(1 << FEATURE_BITS, -1)
    place[kept] = np.arange(len(kept))
    owner, column = owner[common[feature]], place[feature[common[feature]]]
    # Swapped copies only differ in the weights of two names.
    swaps = [(np.concatenate([out, into]), np.repeat([1.0, -1.0], [len(out), len(into)]))
             for _, out, into in counterfactual_pairs(rows)]
    swap_row = np.repeat(np.arange(len(swaps)), [len(f) for f, _ in swaps]).astype(np.int64)
    swap_column = place[np.concatenate([f for f, _ in swaps])] if swaps else np.zeros(0, np.int64)
    swap_sign = np.concatenate([s for _, s in swaps]) if swaps else np.zeros(0)
    seen = swap_column >= 0
    swap_row, swap_column, swap_sign = swap_row[seen], swap_column[seen], swap_sign[seen]

    share = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
    w, bias = np.zeros(len(kept)), 0.0
    mean, spread = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
    for step in range(1, FIT_STEPS + 1):
        score = 1 / (1 + np.exp(-np.clip(
            np.bincount(owner, weights=w[column], minlength=len(rows)) + bias, -40, 40)))
        error = (score - labels) * share
        slope = np.bincount(column, weights=error[owner], minlength=len(kept)) + weight_penalty * w
        if len(swap_row):
            change = np.bincount(swap_row, weights=swap_sign * w[swap_column], minlength=len(swaps))
            slope += swap_penalty / len(swaps) * np.bincount(
                swap_column, weights=swap_sign * change[swap_row], minlength=len(kept))
        slope = np.append(slope, error.sum())
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope * slope
        move = 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    weights[kept] = w
    return ToxicityModel(weights, float(bias))


def train_toxicity(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Fit on at most `texts` labelled documents of each class.

    `docs` has doc_id and text, `labels` doc_id and toxic (0/1; NULLs are ignored).
    The choice depends on a hash of the ids, so it does not change between runs.
    """
    order = F.xxhash64("doc_id")
    known = labels.where("toxic IN (0, 1)").select("doc_id", "toxic").distinct()
    chosen = known.where("toxic = 1").orderBy(order, "doc_id").limit(texts).unionByName(
        known.where("toxic = 0").orderBy(order, "doc_id").limit(texts))
    listed = arrow_udf(_text_features, "array<int>")
    # The chosen ids are bounded by `texts`.
    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select("toxic", listed("text").alias("features")).toArrow())
    rows = [np.asarray(r.values.to_numpy(zero_copy_only=False)) if r.is_valid else np.zeros(0, int)
            for r in found["features"]]
    return fit_model(rows, found["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """`docs` with `toxicity`, 0 to 1; rows stay, a column of that name is replaced."""
    return put_columns(docs, {"toxicity": model.score(F.col(text))})


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fifth of all ids."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from a model that never saw the held-out fifth."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out())
    scored = score_toxicity(docs, train_toxicity(docs, labels))
    return scored.select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
