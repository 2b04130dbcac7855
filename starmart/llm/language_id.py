"""Language of every word, also in texts that switch languages, by a linear-chain CRF.

A word's features are its beginnings and endings, its character n-grams, and the
learned lexicons that hold it.  Learned transitions say how likely one language follows
another, so that unclear words go with their neighbours.  The forward-backward
algorithm turns both into the probability of each language for each word; a text's
language is the one with the most of them.

Labels are known for texts only.  Training joins runs of words from texts of different
languages, which gives sequences that switch and whose every word has a known language.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starmart.llm.frames import put_columns, read_table

WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
UNKNOWN = "und"
# Training reads so many texts of each language, chosen by a hash, and so many runs of so
# many words from each, spread evenly over the whole text.
TRAINING_TEXTS, RUNS, RUN_WORDS = 400, 4, 12
# A lexicon has the words found in so many runs of its language; features need as many words.
LEAST_RUNS, LEAST_WORDS = 3, 3
AFFIX_LETTERS, GRAM_LETTERS = (1, 2, 3, 4), 3
FIT_STEPS = 80
WEIGHT_PENALTY = 1e-4
# Texts are worked on together up to this many words.
WORDS_AT_ONCE = 400_000


def words_of(text: str | None) -> list[str]:
    """The runs of letters of a text, in lower case."""
    return WORD.findall(text.lower()) if text else []


def spread_runs(texts: pa.Array) -> pa.Array:
    """RUNS runs of words from all over each text; a short text is one run."""
    out = []
    for text in texts:
        words = words_of(text.as_py())
        last = max(len(words) - RUN_WORDS, 0)
        starts = sorted({last * i // (RUNS - 1) for i in range(RUNS)})
        out.append([words[s:s + RUN_WORDS] for s in starts] if words else [])
    return pa.array(out, pa.list_(pa.list_(pa.string())))


class Chains:
    """Word sequences of any lengths in one array, worked on side by side."""

    def __init__(self, lengths: np.ndarray):
        self.lengths, self.starts = lengths, np.cumsum(lengths) - lengths
        order = np.argsort(-lengths, kind="stable")
        # Where the t-th word of each sequence of more than t words lies.
        self.longest, sizes = self.starts[order], -lengths[order]
        self.running = np.searchsorted(sizes, -np.arange(lengths.max(initial=0)), side="left")

    def steps(self, back: bool = False):
        for t in range(len(self.running) - 1, -1, -1) if back else range(len(self.running)):
            yield t, self.longest[:self.running[t]] + t

    def forward_backward(self, fit: np.ndarray, follow: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward weights of each word and language, scaled to a sum of 1.

        `fit` weighs the languages of each word, `follow` the steps between languages.
        """
        forward, backward = fit.copy(), np.ones_like(fit)
        for t, at in self.steps():
            if t:
                forward[at] *= forward[at - 1] @ follow
            forward[at] /= forward[at].sum(axis=1, keepdims=True)
        for t, at in self.steps(back=True):
            if t:
                earlier = (backward[at] * fit[at]) @ follow.T
                backward[at - 1] = earlier / earlier.sum(axis=1, keepdims=True)
        return forward, backward


def shares(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """The probability of each language for each word."""
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True)


class LanguageModel:
    """Feature weights by language, lexicons and transitions."""

    def __init__(self, languages: list[str], lexicons: dict[str, str]):
        self.languages, self.lexicons = languages, lexicons
        # Places count from 1.
        self.places: dict[str, int] = {}
        self.weights = np.zeros((1, len(languages)))
        self.follow = np.zeros((len(languages), len(languages)))

    def features(self, word: str) -> list[str]:
        padded = f"^{word}$"
        found = [padded[i:i + GRAM_LETTERS] for i in range(len(padded) - GRAM_LETTERS + 1)]
        found += ["b" + word[:n] for n in AFFIX_LETTERS] + ["e" + word[-n:] for n in AFFIX_LETTERS]
        found.append("in " + self.lexicons.get(word, "none"))
        return found

    def known_features(self, words: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """(word number, place of the feature) for each feature of `words` that has weights."""
        found = [[*filter(None, map(self.places.get, self.features(w)))] for w in words]
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        return (np.repeat(np.arange(len(found)), sizes),
                np.fromiter(chain.from_iterable(found), dtype=np.int64, count=sizes.sum()))

    def word_shares(self, texts: list[list[str]]) -> list[np.ndarray]:
        """For each text, the probability of each language (columns) for each word (rows)."""
        kinds, kind = numbered([w for words in texts for w in words])
        owner, place = self.known_features(kinds)
        fit = fitness(added(self.weights[place], owner, len(kinds)))[kind]
        chains = Chains(np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)))
        found = shares(*chains.forward_backward(fit, np.exp(self.follow)))
        return np.split(found, chains.starts[1:])

    def each_text(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """(text number, word shares) of all texts, a bounded number of words at once.

        Texts of similar length are worked on together, the longest first.
        """
        held: list[list[str]] = []
        numbers: list[int] = []
        size = 0
        for i in np.argsort(-pc.fill_null(pc.binary_length(texts), 0).to_numpy(), kind="stable").tolist():
            words = words_of(texts[i].as_py())
            if held and size + len(words) > WORDS_AT_ONCE:
                yield from zip(numbers, self.word_shares(held))
                held, numbers, size = [], [], 0
            held.append(words)
            numbers.append(i)
            size += len(words)
        if held:
            yield from zip(numbers, self.word_shares(held))

    def text_languages(self, texts: pa.Array) -> pa.Array:
        """Language and score of each text."""
        languages, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for i, found in self.each_text(texts):
            if found.size:
                mean = found.mean(axis=0)
                languages[i], scores[i] = self.languages[mean.argmax()], min(mean.max(), 1)
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores)], ["language", "score"])

    def word_languages(self, texts: pa.Array) -> pa.Array:
        """Language of each word of each text."""
        names, rows = np.array(self.languages, dtype=object), [[]] * len(texts)
        for i, found in self.each_text(texts):
            rows[i] = names[found.argmax(axis=1)].tolist() if found.size else [UNKNOWN] * len(found)
        return pa.array(rows, pa.list_(pa.string()))


def numbered(words: list[str]) -> tuple[dict[str, int], np.ndarray]:
    """The distinct words with a number each, and the number of every word."""
    kinds = {w: i for i, w in enumerate(dict.fromkeys(words))}
    return kinds, np.fromiter(map(kinds.__getitem__, words), dtype=np.int64, count=len(words))


def added(values: np.ndarray, to: np.ndarray, size: int) -> np.ndarray:
    """Sums of the rows of `values` that go to each of `size` rows."""
    result = np.zeros((size, values.shape[1]))
    for column, weights in zip(result.T, values.T):
        column[:] = np.bincount(to, weights=weights, minlength=size)
    return result


def fitness(total: np.ndarray) -> np.ndarray:
    """How well each language fits each word, the best one by 1, from summed weights."""
    return np.exp(np.maximum(total - total.max(axis=1, keepdims=True, initial=-np.inf), -30))


def mixed_sequences(runs: list[tuple[int, list[str]]], seed: int = 5) -> tuple[np.ndarray, list[str], np.ndarray]:
    """(sequence lengths, words, language numbers): runs cut and joined in random order."""
    pick = np.random.default_rng(seed)
    lengths, words, labels = [], [], []
    order = pick.permutation(len(runs))
    while len(order):
        chosen, order = np.split(order, [pick.integers(1, 5)])
        size = 0
        for language, run in (runs[i] for i in chosen):
            words += run
            labels += [language] * len(run)
            size += len(run)
        lengths.append(size)
    return np.array(lengths, dtype=np.int64), words, np.array(labels, dtype=np.int64)


def fit_languages(runs: list[tuple[str, list[str]]]) -> LanguageModel:
    """Fit on (language, words) runs, by the likelihood of the known language of each word."""
    runs = [(language, run) for language, run in runs if run]
    languages = sorted({language for language, _ in runs})
    standing = Counter((word, language) for language, run in runs for word in set(run))
    holders: dict[str, list[str]] = defaultdict(list)
    for (word, language), n in sorted(standing.items()):
        if n >= LEAST_RUNS:
            holders[word].append(language)
    model = LanguageModel(languages, {w: " ".join(found) for w, found in holders.items()})
    if not runs:
        return model
    lengths, words, labels = mixed_sequences([(languages.index(x), run) for x, run in runs])
    kinds, kind = numbered(words)
    counts = Counter(f for w in kinds for f in model.features(w))
    model.places = {f: i for i, f in enumerate((f for f, n in counts.items() if n >= LEAST_WORDS), start=1)}
    owner, place = model.known_features(kinds)
    chains, L = Chains(lengths), len(languages)
    later = np.ones(len(words), dtype=bool)
    later[chains.starts] = False
    later = np.flatnonzero(later)
    known = np.eye(L)[labels]
    seen = np.zeros((L, L))
    np.add.at(seen, (labels[later - 1], labels[later]), 1)
    w = np.zeros((len(model.places) + 1 + L, L))
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, FIT_STEPS + 1):
        fit, follow = fitness(added(w[place], owner, len(kinds)))[kind], np.exp(w[-L:])
        forward, backward = chains.forward_backward(fit, follow)
        ahead = fit[later] * backward[later]
        scale = ((forward[later - 1] @ follow) * ahead).sum(axis=1, keepdims=True)
        expected = (forward[later - 1] / scale).T @ ahead * follow
        wrong = added(shares(forward, backward) - known, kind, len(kinds))
        slope = np.concatenate([added(wrong[owner], place, len(w) - L), expected - seen]) / len(words)
        slope += WEIGHT_PENALTY * w
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope * slope
        w -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-9)
    model.weights, model.follow = w[:-L], w[-L:]
    return model


def train_languages(docs: DataFrame, text: str = "text", lang: str = "lang",
                    texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit on at most `texts` texts of each language; rows without one are ignored.

    Which ones depends on a hash of the text, so it does not change between runs.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    chosen = (docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= texts))
    runs = arrow_udf(spread_runs, "array<array<string>>")
    found = chosen.select("lang", F.explode(runs("text")).alias("run")).toArrow()
    return fit_languages(sorted(zip(found["lang"].to_pylist(), found["run"].to_pylist())))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text",
                       by_word: bool = False) -> DataFrame:
    """`docs` with `language` and `language_score`, and `word_languages` if asked for.

    `language` has the greatest mean probability over all words, which is the score.
    Texts that are NULL or have no letter are `und` with a score of 0; so is every text
    if the model knows no language.  `word_languages` lists one language for each run of
    letters.  Every row stays; input columns named like a result are replaced.
    """
    whole = arrow_udf(model.text_languages, "struct<language:string,score:double>")
    found = docs.withColumn("__found", whole(text))
    columns: dict[str, Column] = {"language": F.col("__found.language"), "language_score": F.col("__found.score")}
    if by_word:
        columns["word_languages"] = arrow_udf(model.word_languages, "array<string>")(text)
    return put_columns(found, columns).drop("__found")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of all ids."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a model that never saw the held-out third."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = train_languages(docs.where(~held_out()))
    return identify_languages(docs.drop("lang"), model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        F.col("language").alias("lang_pred"), F.col("language_score").alias("score"))
