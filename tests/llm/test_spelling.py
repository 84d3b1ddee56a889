"""Spelling groups against a comparison of all pairs of words."""

import random

import pytest

from cardledger.llm.spelling import count_words, group_spellings


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long_ = sorted((a, b), key=len)
    return len(long_) - len(short) == 1 and any(long_[:i] + long_[i + 1:] == short for i in range(len(long_)))


def slow_groups(counts):
    near = {w: [o for o in counts if one_letter_apart(w, o)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        if best and counts[best] >= 10 * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return [(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()]


@pytest.mark.parametrize("letters, most", [("ab", 9), ("abcdé", 12), ("a", 40)])
def test_groups_equal_all_pairs(spark, letters, most):
    rng = random.Random(most)
    words = {"".join(rng.choice(letters) for _ in range(rng.randrange(1, most))) for _ in range(700)}
    words |= {"same" + w + "ending" for w in list(words)[:150]}
    counts = {w: int(10 ** (rng.random() * 5)) for w in words}
    found = group_spellings(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(slow_groups(counts), key=str)


def test_words_are_counted_over_all_texts(make_docs, odd_rows):
    rows = [*odd_rows, (50, "Remember ÄRGERLICH remembers"), (51, "REMEMBER, re-remember2remember\nÄrgerlich short short ÷÷÷÷÷÷÷÷÷÷")]
    found = {r.word: r.n for r in count_words(make_docs(rows)).collect()}
    assert found == {"remember": 4, "Ärgerlich": 2}
    assert count_words(make_docs([])).count() == 0 and group_spellings(count_words(make_docs([]))).count() == 0


def test_very_long_words(spark):
    long_word = "ab" * 20_000
    rows = [(long_word, 50), (long_word + "c", 5), ("x" + long_word, 2), (long_word[1:] + "zz", 1), (None, 3)]
    found = {r.word: r.form for r in group_spellings(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert found == {long_word: None, long_word + "c": long_word, "x" + long_word: long_word, long_word[1:] + "zz": None}
