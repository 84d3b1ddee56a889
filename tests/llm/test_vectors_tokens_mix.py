"""Vector search against brute force, token round trips, and the mix of a sample."""

import math
import random

import pytest
from pyspark.sql import functions as F

from cardledger.llm.inner_products import top_inner_products
from cardledger.llm.mixing import mix_sources
from cardledger.llm.piece_tokens import decode_encoded, default_model_path, encode_documents, load_model
from cardledger.llm.queries import sample_to_mix


def test_top_inner_products_equal_brute_force(spark):
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 0.1 + i % 7) for _ in range(9)]) for i in range(300)]
    rows += [(300 + i, [1.0] * 9) for i in range(40)]
    rows += [(400, None), (401, [1.0, None]), (402, [float("nan")] * 9), (403, [float("inf")] * 9), (404, [2.0, 1.0]), (405, []), (406, [1e15] * 9)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_inner_products(vectors, vectors.where("vec_id % 20 = 0"), k=5).collect()}
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    expected = {}
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-max(-2**63 + 1, min(2**63 - 1, sum(a * b for a, b in zip(whole[q], v)))), i) for i, v in whole.items() if i != q)
        expected |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    assert found == expected


def test_repeated_vectors_count_once(spark):
    rows = [(i, [float(i % 7), float(i % 5)]) for i in range(30)]
    once = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    more = spark.createDataFrame([*rows, rows[0], rows[10], rows[10], rows[13], (20, [-1.0, 9.0]), (20, None)], once.schema)
    found, expected = (sorted(map(tuple, top_inner_products(v, v.where("vec_id % 10 = 0"), k=8).collect())) for v in (more, once))
    assert found == expected and len(found) == 24


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [1.0]), (2, [2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in top_inner_products(vectors, vectors.where("vec_id = 1")).collect()] == [(1, 1, 2, 1024 * 2048)]
    assert top_inner_products(vectors.limit(0), vectors.limit(0)).count() == 0
    assert top_inner_products(vectors, vectors.limit(0)).count() == 0


TEXTS = ["", " ", "  two  spaces ", "\n line\r\n\ttab", "a\x00b", "▁a ▁ b", "<s>marks</s><0x41>", "ﬁne Größe ñandú", "💩👨‍👩‍👧 ok", "x" * 3000,
         "▁" * 200 + "end", "the quick brown fox " * 500, "中文字符 без пробелов"]


def test_tokens_equal_the_library(make_docs, odd_rows):
    rows = [*odd_rows, *enumerate(TEXTS, 100)]
    library = load_model(default_model_path()).library
    encoded = decode_encoded(encode_documents(make_docs(rows))).collect()
    assert sorted((r.doc_id, r.ids, r.text, r.corrected) for r in encoded) == sorted(
        (i, ids, library.decode(ids), 0) for i, t in rows for ids in [library.encode(t or "", add_eos=True)])
    assert all(r.text == (t or "").replace("▁", " ") for r, (_, t) in zip(sorted(encoded), sorted(rows, key=lambda r: (r[0], r[1] or ""))))
    assert encode_documents(make_docs([])).count() == 0


def test_both_agendas_merge_alike():
    model = load_model(default_model_path())
    for text in TEXTS[1:]:
        assert model._merge_short("▁" + text[:300]) == model._merge_long("▁" + text[:300])


@pytest.fixture(scope="module")
def corpus(spark):
    rows = []
    for i in range(6000):
        source = "big" if i % 3 else f"s{i % 5}"
        rows.append((i, "word " * (20 + i % 30), "en" if i % 4 else "de", source, "news" if i % 7 < 5 else "law"))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, topic string").cache()


def test_mix_meets_all_targets(corpus):
    targets = {"source": {"big": 0.4, **{f"s{i}": 0.12 for i in range(5)}}, "lang": {"en": 0.6, "de": 0.4}, "topic": {"news": 0.5, "law": 0.5}}
    mixed = mix_sources(corpus, targets, budget=0.1).cache()
    assert mixed.count() == corpus.count()
    tokens = mixed.agg(F.sum("tokens")).first()[0]
    for column, shares in targets.items():
        found = mixed.groupBy(column).agg((F.sum(F.col("tokens") * F.col("weight")) / tokens).alias("weighted"),
                                          (F.sum(F.col("tokens") * F.col("probability")) / tokens / 0.1).alias("expected"),
                                          (F.sum(F.when(F.col("sampled"), F.col("tokens"))) / tokens / 0.1).alias("drawn")).collect()
        for r in found:
            assert r.weighted == pytest.approx(shares[r[0]], abs=2e-3) and r.expected == pytest.approx(shares[r[0]], abs=2e-3)
            assert r.drawn == pytest.approx(shares[r[0]], abs=0.05)
    assert mixed.exceptAll(mix_sources(corpus, targets, budget=0.1)).count() == 0


def test_mix_repeats_scarce_cells(corpus):
    mixed = mix_sources(corpus, {"source": 0.0}, budget=0.6)
    found = {r.source: r.p for r in mixed.groupBy("source").agg(F.max("probability").alias("p")).collect()}
    assert found["s0"] == 1.0 and found["big"] < 0.5
    assert mixed.agg(F.sum(F.col("tokens") * F.col("expected_copies")) / F.sum("tokens")).first()[0] == pytest.approx(0.6, abs=1e-6)
    tokens = mixed.agg(F.sum("tokens")).first()[0]
    for r in mixed.groupBy("source").agg(F.sum(F.col("tokens") * F.col("expected_copies")).alias("expected"),
                                         F.sum(F.col("tokens") * F.col("copies")).alias("drawn")).collect():
        assert r.expected / tokens == pytest.approx(0.1, abs=1e-3) and r.drawn / tokens == pytest.approx(0.1, abs=0.01)


def test_sample_holds_each_document_as_often_as_drawn(spark, corpus):
    drawn = {r.doc_id: r.copies for r in mix_sources(corpus).collect() if r.copies}
    assert max(drawn.values()) > 1
    assert {r.doc_id: r["count"] for r in sample_to_mix(spark, corpus, "").groupBy("doc_id").count().collect()} == drawn


def test_mix_of_odd_rows(make_docs, odd_rows):
    rows = mix_sources(make_docs(odd_rows, lang=None, source=None)).collect()
    assert len(rows) == len(odd_rows) and all(r.sampled for r in rows if r.doc_id in (1, 2, 3))
    assert mix_sources(make_docs([])).count() == 0


def test_mix_runs_no_python(make_docs, odd_rows):
    plan = mix_sources(make_docs(odd_rows))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
