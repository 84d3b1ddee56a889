"""Toxic texts by a weighted lexicon.

The terms and their weights are learned from labelled documents. A term is a whole word or,
marked by a star, a stem that any ending may follow. Matching runs over the
whole text in one Aho-Corasick pass, after look-alike letters and digits have been folded
together, so `1D10T` and a word with Cyrillic letters match too. Harmless phrases that
contain a term cancel its matches, and the sum of weights is normalised by the text's length.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from cardledger.llm.working import stored

#: Labelled documents that the lexicon is learned from; their choice depends only on the doc_id.
TRAINING_DOCUMENTS = 12_000
#: Lengths of stems, in characters.
STEMS = (4, 5, 6)
#: A term must occur in so many labelled toxic documents.
MIN_TOXIC_DOCUMENTS = 3
#: The least log-odds of a term, and the least G statistic of its counts, which chance exceeds once in 100,000 terms.
MIN_WEIGHT, MIN_EVIDENCE = 2.0, 19.5
#: Letters whose shape passes for a Latin one, in Cyrillic and Greek.
HOMOGLYPHS = dict(zip("авекмнорстухіјѕԁɡαβεηικνορτυχω", "abekmhopctyxijsdgabenikvoptuxw"))
#: Digits and signs that stand in for letters. `l`, `1` and `i` fall together.
SUBSTITUTES = {"0": "o", "1": "i", "l": "i", "|": "i", "!": "i", "3": "e", "4": "a", "@": "a", "5": "s", "$": "s", "7": "t", "8": "b"}
#: Everyday phrases that contain a term without insulting anyone.
EXCEPTIONS = ("clown fish", "trash can", "trash bin", "trash bag", "idiot proof", "pathetic fallacy", "sore loser policy",
              "moron sugar", "pond scum", "soap scum")


@cache
def _folding() -> dict[int, str]:
    """Each letter of the Latin, Greek, Cyrillic and full-width blocks to its plain lower-case shape, one for one."""
    table = {}
    for code in [*range(0x20, 0x250), *range(0x370, 0x530), *range(0x1E00, 0x1F00), *range(0xFF01, 0xFF5F)]:
        base = unicodedata.normalize("NFKD", chr(code))[:1].lower()[:1]
        plain = SUBSTITUTES.get(base) or HOMOGLYPHS.get(base, base)
        if plain != chr(code):
            table[code] = SUBSTITUTES.get(plain, plain)
    return table


def fold(text: str) -> str:
    """`text` in lower case with look-alikes folded; every character keeps its place."""
    return text.translate(_folding())


def _terms(text: str) -> set[str]:
    """The text's words and their stems."""
    words = {w for w in re.findall(r"[^\W\d_]+", fold(text)) if len(w) > 2}
    return words | {w[:n] + "*" for w in words for n in STEMS if len(w) >= n}


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights, and the slope and offset that turn a normalised sum into a probability."""

    weights: dict[str, float]
    slope: float = 1.0
    offset: float = -1.0
    exceptions: tuple[str, ...] = EXCEPTIONS

    def matcher(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for phrase in self.exceptions:
            automaton.add_word(fold(phrase), (len(phrase), None, True))
        for term, weight in self.weights.items():
            stem = term.rstrip("*")
            automaton.add_word(stem, (len(stem), weight, stem == term))
        if self.weights or self.exceptions:
            automaton.make_automaton()
        return automaton


def density(matcher: ahocorasick.Automaton, text: str | None) -> float:
    """The weights of all words that match outside exceptions, over the square root of the number of words.

    Where several terms match a word, the heaviest counts.
    """
    if not text or not len(matcher):
        return 0.0
    found, harmless = [], []
    for last, (length, weight, whole) in matcher.iter(fold(text)):
        start, end = last - length + 1, last + 1
        if (start and text[start - 1].isalnum()) or (whole and end < len(text) and text[end].isalnum()):
            continue
        harmless.append((start, end)) if weight is None else found.append((start, end, weight))
    heaviest: dict[int, float] = {}
    for start, end, weight in found:
        if not any(a <= start and end <= b for a, b in harmless):
            heaviest[start] = max(weight, heaviest.get(start, 0.0))
    total = sum(heaviest.values())
    return total / math.sqrt(1 + text.count(" ")) if total else 0.0


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and how many other documents of a batch each term occurs."""
    for batch in batches:
        toxic, other = Counter(), Counter()
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            (toxic if label else other).update(_terms(text or ""))
        terms = list(toxic | other)
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array([toxic[t] for t in terms], pa.int64()),
                                          pa.array([other[t] for t in terms], pa.int64())], ["term", "toxic", "other"])


def _strongest(terms: list[tuple[str, float, float]]) -> dict[str, float]:
    """Of (term, weight, strength), those near the strongest, without terms that others among them stand for.

    A stem stands for all that it matches, and a stronger word for the stems that it has.
    """
    ranked = sorted(terms, key=lambda t: (-t[2], -len(t[0].rstrip("*")), t[0]))
    chosen: dict[str, float] = {}
    for term, weight, strength in ranked:
        stem = term.rstrip("*")
        if strength >= ranked[0][2] / 4 and not any((c[-1] == "*" and stem.startswith(c[:-1])) or (stem != term and c.startswith(stem))
                                                    for c in chosen):
            chosen[term] = weight
    return chosen


def _fit_probability(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one feature, by Newton steps with a little shrinkage."""
    features, beta = np.c_[x, np.ones(len(x))], np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        slope = features.T @ (y - p) - 1e-2 * beta
        beta += np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + 1e-2 * np.eye(2), slope)
    return float(beta[0]), float(beta[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn the lexicon from `labels` (doc_id, toxic 0 or 1) and their texts.

    The strongest terms come first. Toxic documents that they do not match are then searched for further terms, until
    none is left that chance does not explain; so rare insults are learned beside frequent ones, but not the other words of
    documents that hold an insult anyway. Copies of a text count once. At most `documents` labelled rows are used; rows with a NULL are
    not. Without toxic examples the lexicon is empty.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents))
    examples = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic")),
                      "labelled-texts")
    toxic, total = examples.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    if not 0 < toxic < total:
        return ToxicityModel({})
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("other") + 0.5) / (total - toxic + 1))
    uses = F.col("toxic") + F.col("other")
    evidence = 2 * sum(F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) * total / (uses * n))).otherwise(0.0)
                       for c, n in (("toxic", toxic), ("other", total - toxic)))
    model, left = ToxicityModel({}), examples
    while True:
        terms = (left.mapInArrow(_term_counts, "term string, toxic long, other long").groupBy("term")
                 .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where(F.col("toxic") >= MIN_TOXIC_DOCUMENTS)
                 .where((weight > MIN_WEIGHT) & (evidence > MIN_EVIDENCE)).select("term", weight, F.col("toxic") * weight).collect())
        found = _strongest([tuple(t) for t in terms if t["term"] not in model.weights])
        if not found:
            break
        model = ToxicityModel(model.weights | found)
        left = examples.where((F.col("toxic") == 0) | (_densities(model)("text") == 0))
    points = examples.select(_densities(model)("text").alias("x"), "toxic").toPandas()
    return ToxicityModel(model.weights, *_fit_probability(points["x"].to_numpy(), points["toxic"].to_numpy()))


def _densities(model: ToxicityModel):
    @pandas_udf(DoubleType())
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = model.matcher()
        for texts in batches:
            yield pd.Series([density(matcher, t) for t in texts], dtype="float64")
    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and `score`, the probability from 0 to 1 that a text is toxic, for every row of `docs`.

    Other columns are ignored. NULL and empty texts score like texts without any match.
    """
    logit = F.lit(model.slope) * _densities(model)("text") + F.lit(model.offset)
    return docs.select("doc_id", (1 / (1 + F.exp(-logit))).alias("score"))
