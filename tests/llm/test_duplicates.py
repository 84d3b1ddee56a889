"""Exact, near and line duplicates against plain comparisons of all pairs."""

import hashlib
import random
import re
import time
from itertools import combinations

import pytest
import xxhash

from cardledger.llm.block_names import exact_duplicates
from cardledger.llm.components import connected_components
from cardledger.llm.line_dedup import repeated_lines, variant_keys, within_one_edit, without_repeated_lines
from cardledger.llm.simhash import fingerprint, near_duplicates, one_per_group


def _slow_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in words.translate({i: " " for i in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(nodes, links):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = _groups({n for link in links for n in link}, links)
    assert found == {n: c for n, c in expected.items() if n != c}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_all_pairs(make_docs, odd_rows):
    rng = random.Random(3)
    rows = list(odd_rows)
    for family in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([40, 300]))]
        for member in range(12):
            copy = list(words)
            for _ in range(member // 3):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(9)}"
            rows.append((100 + family * 20 + member, " ".join(copy)))
    prints = {i: _slow_fingerprint(t) for i, t in rows}
    assert all(fingerprint(t) % 2**64 == prints[i] for i, t in rows)
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert any((prints[a] ^ prints[b]).bit_count() == 3 for a, b in links)
    expected = _groups(prints, links)
    found = near_duplicates(make_docs(rows)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{prints[i]:016x}", expected[i]) for i in prints}
    kept = one_per_group(make_docs(rows))
    assert {r.doc_id for r in kept.collect()} == set(expected.values()) and "fingerprint" in kept.columns


def test_near_duplicates_of_nothing(make_docs):
    assert near_duplicates(make_docs([])).count() == 0
    with pytest.raises(ValueError):
        near_duplicates(make_docs([]), max_bits=4)


@pytest.mark.parametrize("block_bytes", [1, 7, 4096])
def test_exact_duplicates_equal_grouping_by_text(make_docs, odd_rows, block_bytes):
    rows = [(i, t if block_bytes > 1 or len(t or "") < 100 else t[:50]) for i, t in odd_rows]
    rows += [(20 + i, "ab" * (i % 5)) for i in range(40)] + [(90, "abab\u0000"), (91, "ab" * 4 + "a")]
    found = exact_duplicates(make_docs(rows), block_bytes).collect()
    same = {}
    for i, t in rows:
        same.setdefault(t or "", []).append(i)
    expected = sorted((i, max(same[t or ""]), len(same[t or ""]), i == max(same[t or ""]),
                       hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows)
    assert sorted(map(tuple, found)) == expected


def test_exact_duplicates_of_nothing(make_docs):
    assert exact_duplicates(make_docs([])).count() == 0


def test_one_edit():
    a = "a b c d".split()
    assert all(within_one_edit(a, b.split()) for b in ["a b c d", "a x c d", "b c d", "a b c", "a b x c d", "a b c d e", "x a b c d"])
    assert not any(within_one_edit(a, b.split()) for b in ["x b c y", "a c b d", "a b", "b c d e", "a b c d e f", "x a b c"])


def _slow_repeats(rows):
    """All pairs of lines of 16 bytes or more; Chinese characters are words."""
    lines = [((i, n), re.sub("([\u4e00-\u9fff])", r" \1 ", line).encode().split()) for i, t in sorted(rows, key=lambda r: r[0]) for n, line in enumerate((t or "").split("\n"))]
    lines = [(place, words) for place, words in lines if sum(map(len, words)) >= 16]
    dropped = set()
    for (a, x), (b, y) in combinations(lines, 2):
        if x == y or (min(len(x), len(y)) >= 5 and within_one_edit(x, y)):
            dropped.add(max(a, b))
    return dropped


def test_repeated_lines_equal_all_pairs(make_docs):
    rng = random.Random(5)
    base = [[rng.choice("abcdefghij") * 3 for _ in range(n)] for n in (3, 4, 5, 6, 9, 10, 11, 10, 25) for _ in range(4)]
    base += [[rng.choice("天地玄黃宇宙洪荒") for _ in range(n)] for n in (4, 6, 12, 30) for _ in range(3)]
    rows = [(900, None), (901, ""), (902, "\n\n")]
    for i in range(120):
        lines = []
        for _ in range(rng.randrange(1, 5)):
            words = list(rng.choice(base))
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                at = rng.randrange(len(words))
                words[at:at + rng.randrange(2)] = [rng.choice("xyz")] * rng.randrange(2)
            lines.append(("" if words and words[0] > "z" else rng.choice([" ", "  "])).join(words))
        rows.append((i, "\n".join(lines)))
    found = {(r.doc_id, n) for r in repeated_lines(make_docs(rows)).collect() for n in r.lines}
    # A distinct line meets earlier distinct lines; the all-pairs version sees the same places.
    assert found == _slow_repeats(rows)
    cleaned = {r.doc_id: r for r in without_repeated_lines(make_docs(rows)).collect()}
    for i, text in rows:
        kept = None if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if (i, n) not in found)
        assert cleaned[i].text == kept and cleaned[i].dropped_lines == sum(p[0] == i for p in found)


def test_short_and_blank_lines_stay(make_docs):
    rows = [(1, "Yes, I do.\n\nYes, I do."), (2, "Yes, I do.\n\nthis line is said twice"), (3, "this line is said twice")]
    assert [(r.doc_id, r.text) for r in without_repeated_lines(make_docs(rows)).orderBy("doc_id").collect()] == [*rows[:2], (3, "")]
    assert without_repeated_lines(make_docs([])).count() == 0


def test_short_notices_repeat_with_another_year(make_docs):
    rows = [(1, "Copyright 2019 by the river company"), (2, "text\nCopyright 2021 by the river company"), (3, "All rights reserved."),
            (4, "All rights reserved."), (5, "All rights reserved?")]
    found = {r.doc_id: (r.text, r.dropped_lines) for r in without_repeated_lines(make_docs(rows)).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("text", 1), 3: (rows[2][1], 0), 4: ("", 1), 5: (rows[4][1], 0)}


def test_near_copy_of_a_very_long_line(make_docs):
    words = [f"w{i * i % 99_991}" for i in range(100_000)]
    began = time.monotonic()
    own, without, gaps = variant_keys(words)
    assert time.monotonic() - began < 5 and len(set(without.tolist())) > 99_000
    assert without[500] == variant_keys(words[:500] + words[501:])[0] and gaps[7] == variant_keys([*words[:7], "x", *words[8:]])[2][7]
    found = repeated_lines(make_docs([(1, " ".join(words)), (2, " ".join(words[:70_000] + words[70_001:]))])).collect()
    assert [(r.doc_id, r.lines) for r in found] == [(2, [0])]


def test_columns_of_documents_are_kept(spark):
    docs = spark.createDataFrame([(1, "a line that is said twice", 5, 6, 7), (2, "a line that is said twice", 5, 6, 7)],
                                 "doc_id long, text string, _id int, lines int, dropped_lines int")
    assert sorted(map(tuple, without_repeated_lines(docs).collect())) == [(1, "a line that is said twice", 5, 6, 0), (2, "", 5, 6, 1)]
