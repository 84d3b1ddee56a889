"""Corpus jobs by name: each takes a SparkSession and a folder of Parquet tables and returns a DataFrame.

The tables are documents (doc_id, text, lang, source), labels (doc_id, quality, toxic),
pages (page_id, url, html) and embeddings (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cardledger.llm import (block_names, inner_products, line_dedup, mixing, piece_tokens, quality, secret_scan, simhash,
                            spelling, toxicity, url_filter, vector_graph, word_runs)
from cardledger.llm.working import stored

#: Sites that editors have decided on: the longest rule that fits a page's URL wins.
SITE_RULES = (url_filter.Rule("block", "net"), url_filter.Rule("allow", "example.net", "/en/"),
              url_filter.Rule("block", "example.com", "/de/"), url_filter.Rule("allow", "org", "/fr/"))
#: One in so many labelled documents is held out, to measure classifiers on documents that they have not seen.
HOLD_OUT = 5
TOXIC_FROM, GOOD_FROM = 0.5, 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(doc_id: str = "doc_id") -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % HOLD_OUT == 0


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, probability and number of copies that bring the corpus to its target mix."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one with the same text that stays."""
    return block_names.exact_duplicates(_table(spark, folder, "documents"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts and a digest of those in plain text, and the places of all."""
    found = secret_scan.scan_secrets(_table(spark, folder, "documents"))
    plain = F.filter("secrets", lambda s: ~s["decoded"])

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, secret_scan.KINDS), F.sha2(places(plain), 256).alias("base_sha256"),
                        places(F.col("secrets")).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products among all vectors for every hundredth vector."""
    vectors = _table(spark, folder, "embeddings")
    return inner_products.top_inner_products(vectors, vectors.where("vec_id % 100 = 0"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = _table(spark, folder, "documents")
    model = toxicity.learn_toxicity(docs, _table(spark, folder, "labels").where(~_held_out()))
    return _predicted(toxicity.score_toxicity(docs, model), TOXIC_FROM)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels that are not held out."""
    docs = _table(spark, folder, "documents")
    weights = quality.learn_quality(docs, _table(spark, folder, "labels").where(~_held_out()))
    return _predicted(quality.score_quality(docs, weights), GOOD_FROM)


def _predicted(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that an earlier document or line has."""
    return line_dedup.without_repeated_lines(_table(spark, folder, "documents")).select("doc_id", "text", "dropped_lines")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the text that they decode to."""
    encoded = piece_tokens.encode_documents(_table(spark, folder, "documents"))
    return piece_tokens.decode_encoded(encoded).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"), "corrected")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block every page, by the site rules or else by the words in its URL."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), SITE_RULES)


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every word of the documents with the common spelling that it is a variant of."""
    return spelling.group_spellings(spelling.count_words(docs))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many passages repeat over and over, the one with the most periods, and digests of all and of the text without them."""
    found = word_runs.periodic_runs(docs)
    more = "r.length * best.period > best.length * r.period"
    top = F.expr(f"aggregate(runs, get(runs, 0), (best, r) -> if({more}, r, best))")
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(F.lit("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """How many near duplicates every vector has, and the group that it is in."""
    return vector_graph.near_duplicate_vectors(_table(spark, folder, "embeddings"))


# The steps that make a training corpus out of documents. Each takes what the one before it has kept.

def keep_civil(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labelled ones among them, does not reject."""
    model = toxicity.learn_toxicity(docs, _table(spark, folder, "labels").where(~_held_out()))
    rejected = toxicity.score_toxicity(docs, model).where(F.col("score") >= TOXIC_FROM)
    return docs.join(stored(rejected.select("doc_id"), "toxic"), "doc_id", "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that repeat earlier ones; n_chars follows the text."""
    cleaned = line_dedup.without_repeated_lines(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.one_per_group(docs).select(docs.columns)


def sample_to_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sample of documents that meets the target mix; documents of scarce kinds can be in it several times."""
    copies = mixing.mix_sources(docs).where("copies <> 1").groupBy("doc_id").agg(F.min("copies").cast("int").alias("_copies"))
    return (docs.join(copies, "doc_id", "left")
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.coalesce("_copies", F.lit(1))))).select(docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document: doc_id, ids and n_tokens."""
    return piece_tokens.encode_documents(docs).select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"))
