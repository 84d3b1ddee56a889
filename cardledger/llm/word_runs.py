"""Passages in which a document repeats itself over and over.

A run is a stretch of words with period q: words q apart are the same. Each document's words are
compressed by Re-Pair, which replaces the most frequent pair of neighbours by a new symbol until one
symbol is left. A run lies across the boundary between the two halves of some symbol, so runs are looked for
once for each symbol, at its boundary, and then translated to all places where the symbol stands. Only
stretches whose words occur in the same order elsewhere in the document are compressed at all.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

MIN_WORDS = 24
MIN_REPEATS = 3
_RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
#: Any so many neighbouring words of a run occur at least twice in it.
_GRAM_LEVEL = 3
_GRAM = 1 << _GRAM_LEVEL
_CANDIDATES = 1 << 20
_DOCS = 256


def re_pair(ids: list[int]) -> tuple[list[tuple[int, int, int]], list[int]]:
    """A grammar for a sequence: (left, right, place) per rule, and how many ids each symbol stands for.

    Symbols up to max(ids) are the ids themselves, rule r is the symbol max(ids) + 1 + r, and `place` is
    where it stands first. Pairs that occur once are joined last, so that the last rule is the whole sequence.
    """
    n, symbols = len(ids), list(ids)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    places = defaultdict(list)
    for i, pair in enumerate(pairwise(symbols)):
        places[pair].append(i)
    queue = [(-len(at), pair) for pair, at in places.items() if len(at) > 1]
    heapify(queue)
    new = max(ids) + 1
    lengths, rules = [1] * new, []
    while queue:
        count, pair = heappop(queue)
        live, end = [], -1
        for i in places.pop(pair, ()):
            j = after[i]
            if symbols[i] == pair[0] and j < n and symbols[j] == pair[1] and i != end:
                live.append(i)
                end = j
        if len(live) < 2:
            continue
        if len(live) < -count:  # other pairs have taken some places since
            places[pair] = live
            heappush(queue, (-len(live), pair))
            continue
        changed = set()
        for i in live:
            j = after[i]
            k, h = after[j], before[i]
            symbols[i], symbols[j], after[i] = new, -1, k
            if k < n:
                before[k] = i
                places[new, symbols[k]].append(i)
                changed.add((new, symbols[k]))
            if h >= 0:
                places[symbols[h], new].append(h)
                changed.add((symbols[h], new))
        for other in changed:
            if len(places[other]) > 1:
                heappush(queue, (-len(places[other]), other))
        rules.append((*pair, live[0]))
        lengths.append(lengths[pair[0]] + lengths[pair[1]])
        new += 1
    row = [(i, s) for i, s in enumerate(symbols) if s >= 0]
    while len(row) > 1:
        joined = []
        for (i, left), (_, right) in zip(row[::2], row[1::2]):
            rules.append((left, right, i))
            lengths.append(lengths[left] + lengths[right])
            joined.append((i, new))
            new += 1
        row = joined + row[len(row) - len(row) % 2:]
    return rules, lengths


class _Names:
    """Equal stretches of 1, 2, 4, ... ids have equal names, so that common stretches are found by halving."""

    def __init__(self, ids: np.ndarray):
        self.levels = [ids]
        while 2 << (len(self.levels) - 1) <= len(ids):
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            pairs = last[:-half].astype(np.int64) * (int(last.max()) + 1) + last[half:]
            self.levels.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))

    def common(self, i: np.ndarray, j: np.ndarray, room: np.ndarray, back: bool) -> np.ndarray:
        """How many ids agree from places i and j on, or before them; at most `room`."""
        total = np.zeros(len(i), np.int64)
        for level in reversed(range(len(self.levels))):
            names, size = self.levels[level], 1 << level
            fits = total + size <= room
            step = -total - size if back else total
            a, b = (np.where(fits, x + step, 0) for x in (i, j))
            total += size * (fits & (names[a] == names[b]))
        return total


def _across(names: _Names, spans: np.ndarray) -> np.ndarray:
    """Runs across the middle of spans (start, middle, end): rows of span number, start, end and period."""
    grams = names.levels[_GRAM_LEVEL].astype(np.int64)
    n = len(grams) + _GRAM
    sorted_places = np.sort(grams * n + np.arange(len(grams)))
    found = [np.empty((0, 4), np.int64)]
    which = np.tile(np.arange(len(spans)), 2)
    anchor = np.concatenate([spans[:, 1], spans[:, 1] - _GRAM])
    start, end = spans[which, 0], spans[which, 2]
    inside = (anchor >= start) & (anchor + _GRAM <= end)
    which, anchor, start, end = (x[inside] for x in (which, anchor, start, end))
    longest = (end - start) // MIN_REPEATS
    low = np.searchsorted(sorted_places, grams[anchor] * n + np.maximum(start, anchor - longest))
    high = np.searchsorted(sorted_places, grams[anchor] * n + np.minimum(end - _GRAM, anchor + longest), "right")
    counts = high - low
    chunk = np.cumsum(counts) // _CANDIDATES
    for part in np.split(np.arange(len(counts)), np.flatnonzero(np.diff(chunk)) + 1):
        row = np.repeat(part, counts[part])
        offset = np.arange(len(row)) - np.repeat(np.cumsum(counts[part]) - counts[part], counts[part])
        other = sorted_places[low[row] + offset] % n
        row, other = row[other != anchor[row]], other[other != anchor[row]]
        i, j = np.minimum(other, anchor[row]), np.maximum(other, anchor[row])
        first = i - names.common(i, j, i - start[row], back=True)
        last = j + names.common(i, j, end[row] - j, back=False)
        fits = last - first >= np.maximum(MIN_WORDS, MIN_REPEATS * (j - i))
        found.append(_shortest_periods(np.stack([which[row], first, last, j - i], 1)[fits]))
    return _shortest_periods(np.concatenate(found))


def _shortest_periods(runs: np.ndarray) -> np.ndarray:
    """Of rows that differ in the last column only, the one with the smallest."""
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.r_[True, (runs[1:, :-1] != runs[:-1, :-1]).any(axis=1)]] if len(runs) else runs


def _grammar_runs(ids: np.ndarray) -> np.ndarray:
    """All runs of a sequence, as rows of start, end and period."""
    rules, lengths = re_pair(ids.tolist())
    first_rule = len(lengths) - len(rules)
    large = [r for r in range(len(rules)) if lengths[first_rule + r] >= MIN_WORDS]
    if not large:
        return np.empty((0, 3), np.int64)
    spans = np.array([(at, at + lengths[left], at + lengths[first_rule + r])
                      for r in large for left, _, at in [rules[r]]])
    found = _across(_Names(ids), spans)
    # Where each symbol stands: the last rule stands at 0, and its halves stand where it does.
    places = defaultdict(list, {first_rule + len(rules) - 1: [np.zeros(1, np.int64)]})
    runs = [np.empty((0, 3), np.int64)]
    ends = np.searchsorted(found[:, 0], np.arange(len(large) + 1))
    for number in reversed(range(len(large))):
        left, right, at = rules[large[number]]
        here = np.concatenate(places.pop(first_rule + large[number]))
        for part, offset in ((left, 0), (right, lengths[left])):
            if lengths[part] >= MIN_WORDS:
                places[part].append(here + offset)
        for _, start, end, period in found[ends[number]:ends[number + 1]]:
            runs.append(np.stack([here + (start - at), here + (end - at), np.full(len(here), period)], 1))
    start, end, period = np.concatenate(runs).T
    # A run that goes on beyond its symbol is found whole at a larger one.
    n = len(ids)
    grows = (start > 0) & (ids[start - 1] == ids[start - 1 + period])
    grows |= (end < n) & (ids[np.minimum(end, n - 1)] == ids[np.minimum(end, n - 1) - period])
    return _shortest_periods(np.stack([start, end, period], 1)[~grows])


def word_runs(words: list[bytes]) -> np.ndarray:
    """Start, length and smallest period of every run, ordered by start and period."""
    n = len(words)
    if n < MIN_WORDS:
        return np.empty((0, 3), np.int64)
    grams = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    for level in range(_GRAM_LEVEL):
        half = 1 << level
        grams = (grams[:-half] ^ (grams[:-half] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15 + 2 * level) + grams[half:]
    ordered = np.sort(grams)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(repeated) < MIN_WORDS - 2 * _GRAM:
        return np.empty((0, 3), np.int64)
    edges = np.diff(np.r_[0, np.isin(grams, repeated).view(np.int8), 0])
    stretches = [(a, b + _GRAM - 1) for a, b in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1))
                 if b + _GRAM - 1 - a >= MIN_WORDS]
    if not stretches:
        return np.empty((0, 3), np.int64)
    known: dict[bytes | int, int] = {}
    ids, origin = [], []
    for a, b in stretches:  # a number that occurs nowhere else keeps neighbouring stretches apart
        ids += [known.setdefault(w, len(known)) for w in [*words[a:b], a]]
        origin.append(np.arange(a, b + 1))
    runs, origin = _grammar_runs(np.array(ids, np.int32)), np.concatenate(origin)
    found = np.stack([origin[runs[:, 0]], runs[:, 1] - runs[:, 0], runs[:, 2]], 1)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run holds after its first period."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _DOCS):
            part = batch.slice(at, _DOCS)
            runs, collapsed = [], []
            for text in part.column(1):
                words = (text.as_py() or "").encode("utf-8", "replace").split()
                runs.append(word_runs(words))
                collapsed.append(b" ".join(_without_repeats(words, runs[-1])))
            columns = np.concatenate(runs).T
            ends = np.cumsum([0] + [len(r) for r in runs])
            listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays([part.column(0), listed, pa.array(collapsed, pa.binary()).cast(pa.string())],
                                             ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of every document, and its text with each run cut down to its first period.

    `docs` needs `doc_id` and `text`; other columns are ignored. Words are separated by white space. A run has
    at least MIN_WORDS words and MIN_REPEATS periods, its period is the smallest one, and no neighbouring word
    extends it. Returns a row per row of `docs`: doc_id, runs (start, length and period in words, ordered by start and period)
    and collapsed, the words that are left, joined by a space. NULL and empty texts have no runs and
    an empty `collapsed`. Repeated rows are treated alike, each on its own.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text")).mapInArrow(_rows, f"doc_id {id_type}, runs {_RUNS}, collapsed string")
