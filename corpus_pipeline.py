"""Makes a training corpus out of raw documents, one stage after another.

Every stage takes (spark, docs, folder), where `folder` holds the tables, works on all that the
stage before it has kept, and returns documents with the same columns; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardledger.llm import queries
from cardledger.llm.working import stored

STAGES = [
    ("toxicity", queries.keep_civil),
    ("line dedup", queries.drop_repeated_lines),
    ("near-duplicate documents", queries.keep_one_of_near_duplicates),
    ("mixing sources", queries.sample_to_mix),
    ("tokens", queries.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`. Each result is written and read again before the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
