"""Ingest jobs: raw exports to typed tables, quarantine and counts.

Each job classifies the rows that have to be compared with others once, keeps that result on executors
(memory, spilling to disk; lost blocks are recomputed from lineage), and writes
from it the cleaned CSV, the Parquet table and the quarantine of rejected
units with their reason. Raw input is only read, so a rerun gives the same
result.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators import checks, cleaning
from cardledger.plans.storage import drop_own_path, new_run_dir, publish
from cardledger.plans.tables import Tables, parted_transactions
from cardledger.schemas import CHARGE_REQUESTS
from cardledger.sources import csv_scan, csv_sink, read_raw, store_parsed, table_scan, unreadable_units

EXPORTS = ["card_users", "card_accounts", "card_txns", "label_batches", "mcc_code_files"]
TABLE_ORDER = ["users", "cards", "transactions", "fraud_labels", "merchants"]


@dataclass
class IngestResult:
    table: str
    table_path: str
    quarantine_path: str
    csv_path: str
    counts: DataFrame  # one row of load counts, computed before unpersisting


def _run_ingest(spark, raw_dir: str, raw_name: str, fmt: str, classify, to_table, table_name: str, out_dir: str,
                partition_by=(), csv_frame=lambda table: table, part=lambda raw: (None, raw)) -> IngestResult:
    """Ingest one export. `part` may set aside rows that are loaded in any case, so that only the others are kept and compared."""
    quarantine_path = f"{out_dir}/_quarantine/{table_name}"
    n_unreadable = 0
    if (unreadable := unreadable_units(spark, raw_dir, raw_name, fmt)) is not None:
        unreadable.write.mode("errorifexists").parquet(f"{quarantine_path}_unreadable")
        # Stored documents are counted by their entries, of which an unreadable one has none.
        n_unreadable = table_scan(spark, f"{quarantine_path}_unreadable").count() if fmt != "parquet" else 0
    plain, others = part(read_raw(spark, raw_dir, raw_name, fmt))
    classified = classify(others).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        table_path = f"{out_dir}/{table_name}"
        table = to_table(classified if plain is None else plain.unionByName(classified))
        if partition_by:
            table = table.hint("rebalance", *map(F.col, partition_by))
        table.write.mode("errorifexists").partitionBy(*partition_by).parquet(table_path)
        cleaning.rejected_units(classified).write.mode("errorifexists").parquet(quarantine_path)
        csv_path = f"{out_dir}/_csv/{table_name}"
        csv_sink(csv_frame(table_scan(spark, table_path)), csv_path)
        counts_frame = cleaning.load_counts(classified, table_name).withColumns(
            {c: F.col(c) + F.lit(n_unreadable) for c in ("rows_read", "rows_rejected")})
        if plain is not None:
            n_plain = F.lit(table_scan(spark, table_path).count()) - F.col("rows_loaded")
            counts_frame = counts_frame.withColumns({c: F.col(c) + n_plain for c in ("rows_read", "rows_loaded")})
        counts = spark.createDataFrame(counts_frame.collect(), counts_frame.schema)
    finally:
        classified.unpersist()
    return IngestResult(table_name, table_path, quarantine_path, csv_path, counts)


def ingest_transactions_to(spark: SparkSession, raw_dir: str, out_dir: str, fmt: str = "parquet") -> IngestResult:
    """Clean the transaction export into `<out_dir>/transactions`, partitioned by year."""
    return _run_ingest(spark, raw_dir, "card_txns", fmt, cleaning.classify_transactions, cleaning.transactions_table,
                       "transactions", out_dir, partition_by=["partition_year"], part=parted_transactions)


def ingest_users_to(spark: SparkSession, raw_dir: str, out_dir: str, fmt: str = "parquet") -> IngestResult:
    return _run_ingest(spark, raw_dir, "card_users", fmt, cleaning.classify_users, cleaning.users_table, "users", out_dir)


def ingest_cards_to(spark: SparkSession, raw_dir: str, out_dir: str, fmt: str = "parquet") -> IngestResult:
    return _run_ingest(spark, raw_dir, "card_accounts", fmt, cleaning.classify_cards, cleaning.cards_table, "cards", out_dir)


def ingest_labels_to(spark: SparkSession, raw_dir: str, out_dir: str, fmt: str = "parquet") -> IngestResult:
    """Labels to a table; the CSV keeps the historical header Transaction_id, Fraud_label."""
    header = lambda t: t.select(F.col("transaction_id").alias("Transaction_id"),
                                F.col("fraud_label").alias("Fraud_label"))
    return _run_ingest(spark, raw_dir, "label_batches", fmt, cleaning.classify_labels, cleaning.labels_table,
                       "fraud_labels", out_dir, csv_frame=header)


def ingest_codes_to(spark: SparkSession, raw_dir: str, out_dir: str, fmt: str = "parquet") -> IngestResult:
    """Codes to the merchants table. The CSV has the header Code, Description; a second one, in
    `_csv/mcc_codes`, has `Code` renamed to `Mcc`."""
    header = lambda t: t.select(F.col("merchant_id").alias("Code"), F.col("description").alias("Description"))
    result = _run_ingest(spark, raw_dir, "mcc_code_files", fmt, cleaning.classify_codes, cleaning.merchants_table,
                         "merchants", out_dir, csv_frame=header)
    csv_sink(read_code_csv(spark, result.csv_path), f"{out_dir}/_csv/mcc_codes")
    return result


def read_code_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read the intermediate code CSV and rename `Code` to `Mcc`."""
    return csv_scan(spark, csv_path, "Code string, Description string").withColumnsRenamed({"Code": "Mcc"})


INGESTS = {
    "users": ingest_users_to,
    "cards": ingest_cards_to,
    "transactions": ingest_transactions_to,
    "fraud_labels": ingest_labels_to,
    "merchants": ingest_codes_to,
}


def raw_tables(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> dict:
    raw = {n: read_raw(spark, raw_dir, n, fmt) for n in EXPORTS}
    # The request feed is a table and never among received files.
    feed = spark.createDataFrame([], CHARGE_REQUESTS) if fmt != "parquet" else read_raw(spark, raw_dir, "charge_requests")
    return {**raw, "charge_requests": feed}


def integrity_violations(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> DataFrame:
    """Every constraint check over the raw exports, as one violations frame."""
    raw = raw_tables(spark, raw_dir, fmt)
    labels = Tables.from_raw(spark, raw_dir, fmt).fraud_labels
    return checks.integrity_report(
        checks.check_primary_key(raw["card_users"], raw["card_accounts"], raw["card_txns"], raw["mcc_code_files"]),
        checks.check_partition_key(raw["card_txns"]),
        checks.check_unique_card_number(raw["card_accounts"]),
        checks.check_not_null(raw["card_accounts"], raw["card_txns"]),
        checks.check_foreign_keys(raw),
        checks.check_domains(raw["card_users"], raw["card_accounts"], raw["card_txns"], labels),
    )


class IntegrityError(RuntimeError):
    pass


def write_integrity_report(spark: SparkSession, raw_dir: str, path: str, reject_path: bool = True,
                           fmt: str = "parquet") -> DataFrame:
    """Write the violations table; fail when blocking rules are violated and no
    reject path (quarantine) is requested."""
    integrity_violations(spark, raw_dir, fmt).write.mode("errorifexists").parquet(path)
    report = table_scan(spark, path)
    if not reject_path:
        blocking = report.where(F.col("rule").isin(list(checks.BLOCKING_RULES))).limit(1).count()
        if blocking:
            raise IntegrityError(f"blocking constraint violations found; see {path}")
    return report


def load_all_tables_to(spark: SparkSession, raw_dir: str, warehouse: str, reject_path: bool = True,
                       fmt: str = "parquet") -> DataFrame:
    """Run the five ingests into staging, check integrity, then publish all five.

    `raw_dir` holds the exports as tables, or with `fmt="files"` as received CSV and JSON files.
    Nothing is published unless every ingest and the integrity gate succeed. Each load
    stages in a folder of its own, which goes in the end, so a failed load can be retried.
    Rejected units and the cleaned CSV files are published beside the tables.
    Returns one row per table with rows_read, rows_loaded, rows_repeated and
    rows_rejected.
    """
    staging = f"{warehouse}/_staging-{uuid.uuid4().hex[:12]}"
    # The five ingests and the integrity checks are independent Spark jobs;
    # submitting them from threads lets the cluster run them side by side.
    try:
        if fmt == "files":
            store_parsed(spark, raw_dir, EXPORTS, f"{staging}/_parsed")
            raw_dir, fmt = f"{staging}/_parsed", "parsed"
        with ThreadPoolExecutor(max_workers=len(TABLE_ORDER) + 1) as pool:
            futures = [pool.submit(INGESTS[name], spark, raw_dir, staging, fmt) for name in TABLE_ORDER]
            report = pool.submit(write_integrity_report, spark, raw_dir, f"{staging}/violations", reject_path, fmt)
            results = [f.result() for f in futures]
            report.result()
        for name in [*TABLE_ORDER, "violations", "_quarantine", "_csv"]:
            publish(spark, f"{staging}/{name}", f"{warehouse}/{name}")
    finally:
        drop_own_path(spark, staging)
    counts = results[0].counts
    for r in results[1:]:
        counts = counts.unionByName(r.counts)
    return counts


def column_profile(table: DataFrame, table_name: str) -> DataFrame:
    """One row per column: its type, the table's rows, the column's values, and the characters of all its text."""
    def measures(f):
        is_text = f.dataType.simpleString() == "string"
        return F.struct(
            F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"), F.count(F.lit(1)).alias("n_rows"),
            F.count(f.name).alias("non_null"),
            (F.coalesce(F.sum(F.length(f.name).cast("bigint")), F.lit(0)) if is_text else F.lit(None).cast("bigint")).alias("n_characters"))

    return table.agg(F.array(*map(measures, table.schema)).alias("columns")).select(F.inline("columns"))


def load_received_files(spark: SparkSession, folder: str, warehouse: str) -> DataFrame:
    """Load the five tables from CSV and JSON files into `warehouse`, and profile every column that was loaded."""
    load_all_tables_to(spark, folder, warehouse, fmt="files")
    profiles = [column_profile(table_scan(spark, f"{warehouse}/{name}"), name) for name in TABLE_ORDER]
    return reduce(DataFrame.unionByName, profiles)


# --- entry points over a fresh run folder -----------------------------------------

def ingest_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = ingest_transactions_to(spark, raw_dir, new_run_dir(spark, "ingest-transactions"))
    return table_scan(spark, r.table_path)


def ingest_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    return table_scan(spark, ingest_users_to(spark, raw_dir, new_run_dir(spark, "ingest-users")).table_path)


def ingest_cards(spark: SparkSession, raw_dir: str) -> DataFrame:
    return table_scan(spark, ingest_cards_to(spark, raw_dir, new_run_dir(spark, "ingest-cards")).table_path)


def ingest_fraud_labels(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = ingest_labels_to(spark, raw_dir, new_run_dir(spark, "ingest-labels"))
    return table_scan(spark, r.table_path)


def ingest_mcc_codes(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = ingest_codes_to(spark, raw_dir, new_run_dir(spark, "ingest-codes"))
    return table_scan(spark, r.table_path)


def load_all_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    return load_all_tables_to(spark, raw_dir, new_run_dir(spark, "warehouse"))


def integrity_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'integrity')}/violations"
    return write_integrity_report(spark, raw_dir, path, reject_path=True)


def cleaning_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rejected units per table and reason, from the same rules the ingests apply."""
    t = Tables.from_raw(spark, raw_dir)
    parts = [
        cleaning.audit_counts(t.users_classified, "users"),
        cleaning.audit_counts(t.cards_classified, "cards"),
        cleaning.audit_counts(t.transactions_classified, "transactions"),
        cleaning.audit_counts(t.labels_classified, "fraud_labels"),
        cleaning.audit_counts(t.codes_classified, "merchants"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
