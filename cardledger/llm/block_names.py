"""Exact duplicates by naming blocks of text.

Every text is cut into blocks of a fixed size. Equal blocks get the same integer name:
the number of the first block that holds these bytes, found by sorting the blocks. Then
neighbouring names are paired and each distinct pair gets a name in the same way, until
one name is left per document. Names come from comparing contents, never from a hash,
so two documents share a name exactly if their texts are identical.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from cardledger.llm.working import stored

BLOCK_BYTES = 4096
#: A block or pair is common if it makes up more than one in so many rows; there can be no more than these.
COMMON_SHARE = 1000
_BATCH_BYTES = 1 << 24


def _cut(block_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc", "doc_id", "sha256", "place", "block"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.binary()]
        for batch in batches:
            rows, size = [], 0
            for doc, doc_id, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                data = (text or "").encode("utf-8")
                digest = hashlib.sha256(data).hexdigest()
                for place in range(max(1, math.ceil(len(data) / block_bytes))):
                    block = data[place * block_bytes:(place + 1) * block_bytes]
                    rows.append((doc, doc_id, digest if place == 0 else None, place, block))
                    size += len(block)
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
    return run


def _named(rows: DataFrame, keys: list[str], total: int) -> DataFrame:
    """Add `name`: the smallest `row` among the rows with equal keys.

    Common keys are named by an aggregation that folds copies before the shuffle, and their
    names (at most COMMON_SHARE of them) are broadcast. The rows that carry them are then spread evenly.
    """
    digest = F.xxhash64(*keys)
    often = rows.groupBy(digest.alias("digest")).count().where(F.col("count") * COMMON_SHARE > total)
    common = (rows.withColumn("digest", digest).join(F.broadcast(often.select("digest")), "digest", "left_semi")
              .groupBy(*keys).agg(F.min("row").alias("common"), F.count("*").alias("copies"))
              .where(F.col("copies") * COMMON_SHARE > total).drop("copies"))
    rows = rows.join(F.broadcast(common), keys, "left")
    is_common: Column = F.col("common").isNotNull()
    alike = Window.partitionBy(*(F.when(~is_common, F.col(k)) for k in keys), F.when(is_common, F.col("row")))
    return rows.withColumn("name", F.coalesce("common", F.min("row").over(alike))).drop("common", *keys)


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents with identical texts; the one with the largest doc_id stays.

    `docs` needs `doc_id` and `text`; other columns are ignored. Returns one row per input
    row: doc_id, keep_id (the doc_id that stays), group_size, kept and text_sha256. NULL
    texts count as empty and equal each other. Of repeated rows with the same id and
    text, all are marked as kept, since they are the same document.
    """
    length = F.coalesce(F.octet_length("text"), F.lit(0))
    blocks_of = F.greatest(F.lit(1), F.ceil(length / block_bytes))
    longest, total = docs.agg(F.coalesce(F.max(blocks_of), F.lit(1)), F.coalesce(F.sum(blocks_of), F.lit(0))).first()
    cut = (docs.select(F.monotonically_increasing_id().alias("doc"), F.col("doc_id").cast("long"), "text")
           .mapInArrow(_cut(block_bytes), "doc long, doc_id long, sha256 string, place int, block binary")
           .withColumn("row", F.monotonically_increasing_id()))
    names = stored(_named(cut, ["block"], total), "block-names")
    for _ in range(math.ceil(math.log2(longest))):
        even = F.col("place") % 2 == 0
        pairs = names.groupBy("doc", F.floor(F.col("place") / 2).cast("int").alias("half")).agg(
            F.first("doc_id").alias("doc_id"), F.max("sha256").alias("sha256"), F.min("row").alias("row"),
            F.max(F.when(even, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("right"))
        names = stored(_named(pairs.withColumnRenamed("half", "place"), ["left", "right"], total), "pair-names")
    groups = stored(names.groupBy("name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                    .where("group_size > 1"), "copies")
    keep = F.coalesce("keep_id", "doc_id")
    return names.join(groups, "name", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), F.col("sha256").alias("text_sha256"))
