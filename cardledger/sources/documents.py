"""Key-value JSON documents: fraud-label batches and category-code files.

Each document is one row, so flattening is a per-row `posexplode` that runs in
parallel across documents; no document is ever gathered on the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardledger.functions import json_object_entries


def label_entries(batches: DataFrame) -> DataFrame:
    """One row per (key, label) entry of every label document.

    Columns: batch_id, received_at, pos (position in the document), key
    (text as written), fraud_label (the JSON string, NULL for JSON null).
    """
    return batches.select(
        "batch_id", "received_at", json_object_entries("payload", "target")
    ).select("batch_id", "received_at", "pos", "key", F.col("value").alias("fraud_label"))


def code_entries(files: DataFrame) -> DataFrame:
    """One row per (code, description) entry of every category-code file."""
    return files.select(
        "file_id", "published_at", json_object_entries("payload")
    ).select("file_id", "published_at", "pos", F.col("key").alias("code"),
             F.col("value").alias("description"))


def read_json_documents(spark, path: str, time_column: str = "received_at", id_column: str = "batch_id"):
    """Read a folder of JSON files as document rows, one row per file.

    Columns: `id_column` (a stable 64-bit hash of the file path), `time_column`
    (the file's modification time) and payload (the whole text). This is
    the shape the label and category-code jobs expect, so files exported by
    other systems can be cleaned without first being loaded into a table.
    """
    df = spark.read.text(path, wholetext=True)
    return df.select(
        F.xxhash64(F.col("_metadata.file_path")).alias(id_column),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias(time_column),
        F.col("value").alias("payload"),
    )


def received_documents(spark, path: str, schema):
    """Documents received as files, one row per file, with the columns of `schema`: id, time and payload.

    Folders may name the id and the time (`batch_id=7/received_at=2020-01-31 08:00:00/`). Plain
    files get them from their path and modification time.
    """
    id_column, time_column, _ = schema.names
    if id_column not in spark.read.text(path).columns:
        return read_json_documents(spark, path, time_column, id_column)
    payload_first = StructType([schema["payload"], schema[id_column], schema[time_column]])
    return spark.read.schema(payload_first).text(path, wholetext=True).select(*schema.names)


# One `"key": "label"` (or `"key": null`) entry of the `target` object.
_ENTRY = r'"([^"]*)"\s*:\s*("([^"]*)"|null)'


def label_entries_from_large_file(spark, path: str, received_at=None, batch_id: int = 0):
    """Entries of one very large label document, read in parallel.

    The file is split on commas into many text records spread over tasks, and
    each record is matched against one `"key": "label"` entry. Valid only when
    keys and labels contain no commas or quotes, which holds for transaction
    ids and Yes/No labels. `monotonically_increasing_id` follows file order
    across splits, so it serves as the entry position; repeats keep every
    occurrence for the cleaning rules to resolve.
    """
    parts = spark.read.option("lineSep", ",").text(path)
    entry = parts.select(
        F.regexp_extract("value", _ENTRY, 1).alias("key"),
        F.regexp_extract("value", _ENTRY, 2).alias("raw"),
        F.regexp_extract("value", _ENTRY, 3).alias("label"),
        F.monotonically_increasing_id().alias("pos"),
    ).where(F.col("raw") != "")
    return entry.select(
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.lit(received_at).cast("timestamp_ntz").alias("received_at"),
        "pos", "key",
        F.when(F.col("raw") == "null", F.lit(None)).otherwise(F.col("label")).alias("fraud_label"),
    )
