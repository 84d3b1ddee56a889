"""File sources and sinks.

Raw exports are read with their declared schemas so that nothing is inferred
from the data; CSV is read and written with `"` as escape so that doubled
quotes in descriptions survive a round trip, and trailing spaces are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cardledger.functions import is_json_document
from cardledger.schemas import RAW_SCHEMAS
from cardledger.sources.documents import received_documents


#: Texts that stand for a missing value in the CSV exports, quoted or not.
NULL_TEXTS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
              "NULL", "NaN", "None", "n/a", "nan", "null"]
_MALFORMED = "malformed_line"


def read_raw(spark: SparkSession, raw_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read the raw export `name` from `raw_dir` with its declared schema.

    With `fmt="parquet"` the export is `<raw_dir>/<name>.parquet`. With `fmt="files"` it is
    `<raw_dir>/<name>.csv` (a file or a folder of files), or for JSON documents the folder
`<raw_dir>/<name>`; `fmt="parsed"` reads what `store_parsed` made of such files. What cannot be read from such files is left out here and
    returned by `unreadable_units`. Columns are projected in declared order so later column pruning
    still reaches the scan.
    """
    schema = RAW_SCHEMAS[name]
    if fmt == "parquet":
        df = spark.read.parquet(f"{raw_dir}/{name}.parquet")
    elif "payload" in schema.names:
        df = _received(spark, raw_dir, name, fmt).where(is_json_document("payload"))
    else:
        df = _received(spark, raw_dir, name, fmt).where(~_misfit(schema))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def unreadable_units(spark: SparkSession, raw_dir: str, name: str, fmt: str = "parquet") -> DataFrame | None:
    """What no rows or entries can be made of, with a `reason`; None for tables, whose rows are typed already.

    These are documents that are not valid JSON, and CSV rows with text that does not fit a typed
    column or with too few or too many fields (`malformed_line` holds the whole line).
    """
    schema = RAW_SCHEMAS[name]
    if "payload" in schema.names:
        docs = read_raw(spark, raw_dir, name) if fmt == "parquet" else _received(spark, raw_dir, name, fmt)
        return docs.where(~is_json_document("payload")).withColumn("reason", F.lit("bad_json"))
    if fmt == "parquet":
        return None
    reason = F.when(F.col(_MALFORMED).isNotNull(), "bad_line").otherwise("bad_type")
    return _received(spark, raw_dir, name, fmt).where(_misfit(schema)).withColumn("reason", reason)


def _received(spark: SparkSession, raw_dir: str, name: str, fmt: str) -> DataFrame:
    """A received export before anything is left out: documents, or the text of every CSV field."""
    schema = RAW_SCHEMAS[name]
    if fmt == "parsed":
        return spark.read.parquet(f"{raw_dir}/{name}")
    if "payload" in schema.names:
        return received_documents(spark, f"{raw_dir}/{name}", schema)
    return _export_text(spark, f"{raw_dir}/{name}.csv", schema)


def store_parsed(spark: SparkSession, raw_dir: str, names: list[str], path: str) -> None:
    """Go over received files once and store their fields and documents as tables, for jobs that read them many times."""
    for name in names:
        _received(spark, raw_dir, name, "files").write.parquet(f"{path}/{name}")


def _export_text(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The columns of a CSV export as text, missing values as NULL, and the line itself if it is malformed."""
    text = StructType([StructField(n, StringType()) for n in [*schema.names, _MALFORMED]])
    rows = _csv_reader(spark).option("columnNameOfCorruptRecord", _MALFORMED).option("enforceSchema", False).schema(text).csv(path)
    return rows.select(*[F.when(~F.col(n).isin(NULL_TEXTS), F.col(n)).alias(n) for n in schema.names], _MALFORMED)


def _misfit(schema: StructType) -> Column:
    """Whether a row of export text is malformed or holds text that its column's type cannot take."""
    misfit = F.col(_MALFORMED).isNotNull()
    for f in schema.fields:
        if f.dataType != StringType():
            misfit = misfit | (F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull())
    return misfit


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    """Reads a header, doubled quotes, line breaks in quoted text and outer spaces."""
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def csv_scan(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a CSV file with a header. Quoted text may hold line breaks, so one file is one task.

    `schema` declares the columns (no inference).
    """
    reader = _csv_reader(spark)
    return reader.schema(schema).csv(path) if schema is not None else reader.csv(path)


def csv_sink(df: DataFrame, path: str) -> None:
    """Write a CSV with a header and no row index, replacing the target folder.

    Callers must never point this at the folder the frame was read from.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def table_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a whole stored Parquet table, partition columns included."""
    return spark.read.parquet(path)


def append_rows(df: DataFrame, path: str, schema, partition_by=None) -> None:
    """Append rows to the table at `path` matching columns by name.

    Columns the input lacks are written as NULL; the table's column order and
    types come from `schema`.
    """
    present = set(df.columns)
    out = df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
    writer = out.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
