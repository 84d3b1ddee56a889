"""Runs found through a grammar against a plain search for every period."""

import random

import numpy as np
import pytest

from cardledger.llm.word_runs import periodic_runs, re_pair, word_runs


def slow_runs(words, min_words=24, repeats=3):
    """For every period, the maximal stretches that keep it; of equal stretches, the smallest period."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_words, repeats * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _repetitive(rng):
    words = []
    for _ in range(rng.randrange(1, 6)):
        unit = [rng.choice("abc") for _ in range(rng.randrange(1, 14))]
        if rng.random() < 0.4:
            unit = unit * rng.randrange(2, 5) + [rng.choice("abcd")]
        passage = unit * rng.randrange(1, 12)
        words += passage[:rng.randrange(1, len(passage) + 1)]
        if rng.random() < 0.5:
            words += [f"w{rng.randrange(400)}" for _ in range(rng.randrange(40))]
    return words


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(1)
    total = 0
    for _ in range(1500):
        words = _repetitive(rng)
        expected = slow_runs(words)
        assert [tuple(r) for r in word_runs([w.encode() for w in words])] == expected
        total += len(expected)
    assert total > 1000


@pytest.mark.parametrize("text", ["a" * 30, "ab" * 15, "abcab" * 9, "aaab" * 3 + "b" * 30, "abcdefgh", "aa"])
def test_grammar_spells_out_its_sequence(text):
    ids = [ord(c) - 97 for c in text]
    rules, lengths = re_pair(ids)
    first = len(lengths) - len(rules)

    def spell(symbol):
        return [symbol] if symbol < first else spell(rules[symbol - first][0]) + spell(rules[symbol - first][1])

    assert spell(len(lengths) - 1) == ids
    for r, (_, _, place) in enumerate(rules):
        part = spell(first + r)
        assert len(part) == lengths[first + r] and ids[place:place + len(part)] == part


def test_runs_of_documents(make_docs, odd_rows):
    rows = [*odd_rows, (20, "to be " * 30), (20, "to be " * 30), (21, "x " * 24), (22, "x " * 23),
            (23, "start " + "la  li\nlo\t" * 9 + "end"), (24, "über ß " * 20)]
    found = sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(make_docs(rows)).collect())
    expected = []
    for doc_id, text in rows:
        words = (text or "").split()
        runs = slow_runs(words) if len(words) < 1000 else [(0, len(words), 997)]
        again = {i for s, length, p in runs for i in range(s + p, s + length)}
        expected.append((doc_id, runs, " ".join(w for i, w in enumerate(words) if i not in again)))
    assert found == sorted(expected)
    assert periodic_runs(make_docs([])).count() == 0


def test_a_long_text_of_one_word_takes_one_run():
    assert np.array_equal(word_runs([b"a"] * 200_000), [[0, 200_000, 1]])
