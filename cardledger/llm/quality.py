"""Text quality by supervised subword embeddings.

Every word and every character n-gram in it has a learned vector, found by hashing. A
document is the average of these vectors, and a softmax layer turns it into the
probability of good quality. Both are trained together by stochastic gradient descent in numpy.
Since the average comes last, scoring needs one number per distinct word, which each task keeps.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

#: Labelled documents used for training; their choice depends only on the doc_id.
TRAINING_DOCUMENTS = 4_000
BUCKETS = 1 << 16
DIMENSIONS = 8
NGRAM = 3
EPOCHS = 4
LEARNING_RATE = 0.5
#: Words, and n-grams, whose contribution a task keeps.
_KEPT = 500_000
#: Stands before a word that repeats the one before it.
_REPEAT = "\x02"


def words_of(text: str | None) -> list[str]:
    """The text's words; a direct repeat of a word becomes a mark of its own."""
    words = (text or "").split()
    return [_REPEAT if a == b else a for a, b in zip(words, ["", *words])]


def grams_of(word: str) -> list[str]:
    """The word and the character n-grams in it, its ends marked."""
    marked = f"<{word}>"
    return [marked, *[marked[i:i + NGRAM] for i in range(len(marked) - NGRAM + 1)]]


def bucket_of(gram: str) -> int:
    return zlib.crc32(gram.encode("utf-8", "replace")) % BUCKETS


def train_quality(texts: list[str | None], good: list[int], seed: int = 7) -> np.ndarray:
    """How much each bucket speaks for good quality; the last entry is the offset.

    Without examples of both classes every entry is zero, and all texts score 0.5.
    """
    weights = np.zeros(BUCKETS + 1, np.float64)
    if len(set(good)) < 2:
        return weights
    bags, bucket = [], cache(bucket_of)
    for text in texts:
        bag: Counter = Counter()
        for word, n in Counter(words_of(text)).items():
            for gram in grams_of(word):
                bag[bucket(gram)] += n
        total = max(1, sum(bag.values()))
        bags.append((np.fromiter(bag, np.int64, len(bag)), np.fromiter(bag.values(), np.float64, len(bag)) / total))
    rng = np.random.default_rng(seed)
    vectors, output, offset = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)), rng.normal(0, 0.1, (DIMENSIONS, 2)), np.zeros(2)
    steps, step = EPOCHS * len(bags), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(bags)):
            rate = LEARNING_RATE * (1 - step / steps)
            step += 1
            ids, share = bags[i]
            mean = share @ vectors[ids]
            logits = mean @ output + offset
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[good[i]] -= 1
            pull = output @ error
            output -= rate * np.outer(mean, error)
            offset -= rate * error
            # A document moves its vectors by their share, scaled so that long and short ones learn alike.
            vectors[ids] -= rate * np.outer(share / max(share.max(initial=0), 1e-9), pull)
    weights[:-1], weights[-1] = vectors @ (output[:, 1] - output[:, 0]), offset[1] - offset[0]
    return weights


class _Kept(dict):
    """Values by key, each worked out once. It starts afresh when full, so memory stays bounded."""

    def __init__(self, value):
        self.value = value

    def __missing__(self, key: str):
        if len(self) >= _KEPT:
            self.clear()
        self[key] = value = self.value(key)
        return value


class QualityScorer:
    """Scores texts with trained weights, keeping what it worked out about each word."""

    def __init__(self, weights: np.ndarray):
        by_bucket, self.offset = weights[:-1].tolist(), float(weights[-1])
        self.grams = _Kept(lambda gram: by_bucket[bucket_of(gram)])
        self.words = _Kept(self._word)

    def _word(self, word: str) -> tuple[float, int]:
        whole, *grams = grams_of(word)
        return self.grams.value(whole) + sum([self.grams[g] for g in grams]), 1 + len(grams)

    def __call__(self, text: str | None) -> float:
        values = [self.words[word] for word in words_of(text)]
        mean = sum([v for v, _ in values]) / max(1, sum([n for _, n in values]))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, mean + self.offset))))


def learn_quality(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Train on at most `documents` rows of `labels` (doc_id, quality 0 or 1) and their whole texts."""
    chosen = (labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").collect()
    return train_quality([r["text"] for r in rows], [int(r["quality"]) for r in rows])


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id and `score`, the probability from 0 to 1 of good quality, for every row of `docs`.

    Other columns are ignored. NULL and empty texts get the score of the offset alone.
    """
    @pandas_udf(DoubleType())
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = QualityScorer(weights)
        for texts in batches:
            yield pd.Series([scorer(t) for t in texts], dtype="float64")

    return docs.select("doc_id", scores("text").alias("score"))
