"""Text classifier on learned subword embeddings.

A text is the average of the vectors of its features, and a softmax over that average gives the class.
Features are hashed: each word with its edges, the word's character n-grams, and a marker for every
repeated word or three-word sequence: what repeats differs from text to text, so it gets one shared vector.
Vectors and output weights are learned together by stochastic gradient descent in numpy.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from spendcat.llm.texts import add_columns

BUCKETS = 1 << 16
GRAM_SIZES = (3, 4)
LONGEST_WORD = 64
REPEATED = xxh32_intdigest("repeated sequence") % BUCKETS
MAX_CACHED_WORDS = 500_000


def word_features(word: str) -> list[int]:
    """The buckets of a word and its character n-grams. A longer string than any word, such as encoded
    data, is taken in pieces of 64 characters, so that its features do not need a table of their own."""
    edged = f"<{word}>"
    grams = [edged[i : i + n] for n in GRAM_SIZES for i in range(len(edged) - n + 1)]
    return [xxh32_intdigest(g) % BUCKETS for g in [edged, *grams]]


def split_words(text: str | None) -> list[str]:
    words = (text or "").split()
    if any(len(w) > LONGEST_WORD for w in words):
        words = [w[i : i + LONGEST_WORD] for w in words for i in range(0, len(w), LONGEST_WORD)]
    return words


def count_repeated(words: list[str]) -> int:
    """Three-word sequences that occurred earlier in the text, and words that follow themselves."""
    sequences = list(zip(words, words[1:], words[2:], strict=False))
    return len(sequences) - len(set(sequences)) + sum(map(eq, words, words[1:]))


@dataclass(frozen=True)
class SubwordModel:
    """`margins[f]` is feature f's vector times the difference of the two classes' output weights, which is
    all that the softmax of an average needs."""

    margins: np.ndarray
    bias: float

    def scorer(self) -> Callable[[list], list[tuple[float]]]:
        """A function from texts to the probability of class 1. It remembers the words it has met."""
        cache: dict[str, tuple[float, int]] = {}
        margins = self.margins.tolist()

        def score(text: str | None) -> float:
            words = split_words(text)
            repeated = count_repeated(words)
            total, n = margins[REPEATED] * repeated, repeated
            for word in words:
                known = cache.get(word)
                if known is None:
                    if len(cache) >= MAX_CACHED_WORDS:
                        cache.clear()
                    features = word_features(word)
                    known = cache[word] = (sum(map(margins.__getitem__, features)), len(features))
                total += known[0]
                n += known[1]
            return float(1 / (1 + np.exp(-np.clip(total / max(n, 1) + self.bias, -50, 50))))

        return lambda texts: [(score(t),) for t in texts]


def _bag(text: str | None, cache: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of a text with their shares."""
    words = split_words(text)
    for word in words:
        if word not in cache:
            cache[word] = np.array(word_features(word), np.int32)
    repeated = np.full(count_repeated(words), REPEATED, np.int32)
    found, counts = np.unique(np.concatenate([*map(cache.__getitem__, words), repeated]), return_counts=True)
    return found, (counts / max(counts.sum(), 1)).astype(np.float32)


def train(
    texts: list[str | None], labels: list[int], dim: int = 8, epochs: int = 12, rate: float = 2.0, seed: int = 7
) -> SubwordModel:
    """Fits vectors and softmax weights on texts labelled 0 or 1, one text at a time, with a falling rate."""
    rng, cache = np.random.default_rng(seed), {}
    bags = [_bag(t, cache) for t in texts]
    vectors = rng.uniform(-1 / dim, 1 / dim, (BUCKETS, dim)).astype(np.float32)
    weights, bias = np.zeros((2, dim), np.float32), np.zeros(2, np.float32)
    step, steps = 0, epochs * len(bags)
    for _ in range(epochs):
        for i in rng.permutation(len(bags)):
            (features, shares), now = bags[i], np.float32(rate * (1 - step / steps))
            mean = shares @ vectors[features]
            scores = weights @ mean + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[int(labels[i])] -= 1
            toward = error @ weights
            weights -= now * np.outer(error, mean)
            bias -= np.float32(0.05) * now * error
            vectors[features] -= now * shares[:, None] * toward
            step += 1
    return SubwordModel(vectors @ (weights[1] - weights[0]), float(bias[1] - bias[0]))


def fit_on_sample(
    docs: DataFrame, labelled: DataFrame, label: str, max_rows: int = 3000, key: str = "doc_id", text: str = "text"
) -> SubwordModel:
    """Trains on at most `max_rows` labelled rows, chosen by a hash of their key, so that every run and every
    order of the input gives the same model. Rows without key or label are not used. With no labelled rows
    every text scores 0.5."""
    rows = labelled.select(key, F.col(label).cast("int").alias("_label")).dropna().dropDuplicates([key])
    rows = rows.orderBy(F.xxhash64(F.col(key).cast("string")), key).limit(max_rows)
    sample = docs.select(key, F.col(text).alias("_text")).join(F.broadcast(rows), key)
    found = sorted(sample.select(key, "_text", "_label").collect(), key=lambda r: (r[0], r[1] or ""))
    return train([r["_text"] for r in found], [r["_label"] for r in found])


def score_texts(docs: DataFrame, model: SubwordModel, text: str = "text", score: str = "score") -> DataFrame:
    """Adds the probability of class 1. A null or empty text has no features and gets the model's bias."""
    return add_columns(docs, text, f"`{score}` double", model.scorer)
