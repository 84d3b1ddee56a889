"""Transactions stored for lookups by client, by card and by transaction id.

A table can be sorted by one column only. Here the rows follow a space-filling curve through all
lookup columns instead: each column is cut into ranges of about equal row counts, and the bits of a row's ranges
are interleaved into its place on the curve. Every file then holds narrow ranges of every column,
and Parquet's statistics let a lookup by any of them skip most files and row groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.plans.storage import new_run_dir, written_once
from cardledger.plans.tables import Tables
from cardledger.schemas import MONEY_SUM
from cardledger.sources import table_scan

LOOKUP_COLUMNS = ["client_id", "card_id", "transaction_id"]
#: Each column is cut into 2 to the power of this many ranges.
RANGE_BITS = 8
#: Row groups are the units that a lookup skips, so they are small.
ROW_GROUP_BYTES = 1 << 20


def _range_place(column: str, starts: list, places: list[int]) -> Column:
    """The place of the range in which a value lies, by halving the sorted starts of the ranges; NULL lies in the first."""
    if not starts:
        return F.lit(places[0]).cast("bigint")
    middle = len(starts) // 2
    return F.when(F.col(column) >= starts[middle], _range_place(column, starts[middle + 1:], places[middle + 1:])).otherwise(
        _range_place(column, starts[:middle], places[:middle + 1]))


def _spread(number: int, step: int, offset: int) -> int:
    """The bits of `number`, `step` places apart, from `offset` on."""
    return sum((number >> bit & 1) << bit * step + offset for bit in range(number.bit_length()))


def curve_place(rows: DataFrame, columns: list[str], bits: int = RANGE_BITS) -> Column:
    """The place of each row on a curve through `columns`, from 0 to 2 to the power of bits * len(columns).

    Ranges are cut at approximate quantiles, so a value that holds many rows takes a range of its own.
    """
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = rows.approxQuantile(columns, shares, 1 / (1 << bits + 1)) if columns else []
    place = F.lit(0).cast("bigint")
    for number, (column, starts) in enumerate(zip(columns, cuts)):
        starts = sorted(set(starts))
        places = [_spread(i, len(columns), number) for i in range(len(starts) + 1)]
        place = place.bitwiseOR(_range_place(column, starts, places))
    return place


def store_for_lookups(tx: DataFrame, path: str, columns: list[str] = LOOKUP_COLUMNS) -> None:
    """Add `tx` to the lookup table at `path`, which is created if it does not exist.

    Each call sorts its own rows and adds files; earlier files stay as they are, so appending costs no rewrite.
    Finding the ranges, cutting the curve and sorting each go over the rows, so they are stored first.
    """
    tx = written_once(tx, "lookup-rows")
    ordered = tx.withColumn("_place", curve_place(tx, columns))
    writer = ordered.repartitionByRange("_place").sortWithinPartitions("_place").drop("_place").write.mode("append")
    for column in columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)


def look_up(spark: SparkSession, path: str, column: str, value: int) -> DataFrame:
    """All stored transactions with one value in a lookup column."""
    return table_scan(spark, path).where(F.col(column) == value)


def answer(tx: DataFrame, lookups: DataFrame) -> DataFrame:
    """Count, total and first and last date for every waiting lookup.

    `lookups` has lookup_column (client_id, card_id or transaction_id) and lookup_value. Transactions are cut down to those
    asked for and summed up before they meet the lookups, so that a busy client costs a row per task. Lookups that
    find nothing keep their row. Repeated lookups are answered once.
    """
    lookups = lookups.where("lookup_value IS NOT NULL").distinct()
    found = None
    for column in LOOKUP_COLUMNS:
        asked = lookups.where(F.col("lookup_column") == column).select(F.col("lookup_value").alias(column))
        sums = tx.select(*dict.fromkeys([column, "amount", "transaction_date"])).join(asked, column, "left_semi").groupBy(column).agg(
            F.count(F.lit(1)).alias("n_rows"), F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
            F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date"))
        part = sums.select(F.lit(column).alias("lookup_column"), F.col(column).alias("lookup_value"), *sums.columns[1:])
        found = part if found is None else found.unionByName(part)
    return lookups.join(found, ["lookup_column", "lookup_value"], "left").select(
        "lookup_column", "lookup_value", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "total_amount", "first_date", "last_date")


def waiting_lookups(requests: DataFrame, labels: DataFrame) -> DataFrame:
    """The clients and cards of new charges, and the transactions labelled fraudulent."""
    asked = [(requests, "client_id"), (requests, "card_id"), (labels.where("fraud_label = 'Yes'"), "transaction_id")]
    first, *others = [rows.select(F.lit(column).alias("lookup_column"), F.col(column).cast("bigint").alias("lookup_value")) for rows, column in asked]
    for rows in others:
        first = first.union(rows)
    return first


def answer_lookups(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the transactions for lookups, then answer those that new charges and fraud labels raise."""
    t, path = Tables.from_raw(spark, raw_dir), f"{new_run_dir(spark, 'lookups')}/transactions"
    store_for_lookups(t.whole_transactions, path)
    return answer(table_scan(spark, path), waiting_lookups(t.charge_requests, t.fraud_labels))
