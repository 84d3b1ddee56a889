"""Round trips and rerun laws of the storage jobs."""

import datetime as dt
import os

from pyspark.sql import functions as F

from cardledger.operators import cleaning
from cardledger.plans.ingest import load_all_tables_to
from cardledger.plans.storage import new_run_dir
from cardledger.plans.tables import Tables
from cardledger.sources import csv_scan, csv_sink, table_scan


def _same_multiset(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_round_trip_keeps_quotes_commas_and_spaces(spark, scratch):
    # Made-up code descriptions with the awkward characters real files contain.
    rows = [(1, ' "quoted", comma  '), (2, "Café — ok"), (3, None), (4, "  padded  ")]
    df = spark.createDataFrame(rows, "Code long, Description string")
    csv_sink(df, f"{scratch}/codes")
    back = csv_scan(spark, f"{scratch}/codes", "Code long, Description string")
    assert _same_multiset(df, back)


def test_load_counts_add_up(spark, data_root):
    run = new_run_dir(spark, "law-test")
    counts = load_all_tables_to(spark, f"{data_root}/odd", run).collect()
    assert {r.table_name for r in counts} == {"users", "cards", "transactions", "fraud_labels", "merchants"}
    for r in counts:
        assert r.rows_read == r.rows_loaded + r.rows_repeated + r.rows_rejected
    for name in ["users", "cards", "transactions", "fraud_labels", "merchants", "violations"]:
        assert table_scan(spark, f"{run}/{name}").count() >= 0


def test_second_load_replaces_the_first(spark, data_root):
    run = new_run_dir(spark, "law-test")
    once = sorted(load_all_tables_to(spark, f"{data_root}/odd", run).collect())
    assert sorted(load_all_tables_to(spark, f"{data_root}/odd", run).collect()) == once
    assert table_scan(spark, f"{run}/_quarantine/transactions").count() > 0


def test_every_raw_row_is_accounted_for(spark, data_root):
    raw = Tables.from_raw(spark, f"{data_root}/odd")
    classified = raw.transactions_classified
    total = classified.agg(F.sum("n_copies")).first()[0]
    assert total == raw.raw("card_txns").count()
    assert cleaning.rejected_units(classified).where(F.col("reason").isNull()).count() == 0


def test_raw_export_reads_the_same_from_csv(spark, data_root, scratch):
    from cardledger.sources import read_raw

    parquet = read_raw(spark, f"{data_root}/odd", "card_txns")
    csv_sink(parquet, f"{scratch}/card_txns.csv")
    back = read_raw(spark, scratch, "card_txns", fmt="files")
    assert back.schema == parquet.schema
    assert _same_multiset(parquet, back)


def test_cleaned_csv_matches_the_table(spark, data_root):
    from cardledger.plans.ingest import ingest_cards_to
    from cardledger.schemas import CARDS

    run = new_run_dir(spark, "law-test")
    r = ingest_cards_to(spark, f"{data_root}/odd", run)
    assert _same_multiset(table_scan(spark, r.table_path), csv_scan(spark, r.csv_path, CARDS))


def test_reports_on_published_tables_equal_reports_on_raw(spark, data_root):
    from cardledger.operators import reports

    raw_dir = f"{data_root}/odd"
    run = new_run_dir(spark, "law-test")
    load_all_tables_to(spark, raw_dir, run)
    stored, raw = Tables.from_warehouse(spark, run), Tables.from_raw(spark, raw_dir)
    for build in (lambda t: reports.fraud_by_location(t.transactions, t.fraud_labels),
                  lambda t: reports.card_exposure(t.transactions, t.cards),
                  lambda t: reports.big_transactions(t.transactions, t.users, t.merchants)):
        assert _same_multiset(build(stored), build(raw))


def test_json_files_read_like_document_rows(spark, scratch):
    import json
    import os

    from cardledger.operators import cleaning
    from cardledger.sources import label_entries, label_entries_from_large_file, read_json_documents

    # Made-up label documents written as files.
    os.makedirs(f"{scratch}/labels")
    entries = {str(7000000 + i): ("Yes" if i % 97 == 0 else "No") for i in range(5000)}
    with open(f"{scratch}/labels/a.json", "w") as fh:
        json.dump({"target": entries}, fh)
    docs = read_json_documents(spark, f"{scratch}/labels")
    assert docs.count() == 1
    table = cleaning.labels_table(cleaning.classify_labels(docs))
    assert {(int(k), v) for k, v in entries.items()} == {tuple(r) for r in table.collect()}

    # The split scan of one large file yields the same entries in the same order.
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        big = label_entries_from_large_file(spark, f"{scratch}/labels/a.json")
        assert big.rdd.getNumPartitions() > 1
        assert [(r.key, r.fraud_label) for r in big.orderBy("pos").collect()] == list(entries.items())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    via_rows = label_entries(docs).orderBy("pos").select("key", "fraud_label").collect()
    assert [tuple(r) for r in via_rows] == list(entries.items())


def test_code_csv_reads_back_with_mcc_column(spark, data_root):
    from cardledger.plans.ingest import ingest_codes_to, read_code_csv

    run = new_run_dir(spark, "law-test")
    r = ingest_codes_to(spark, f"{data_root}/odd", run)
    back = read_code_csv(spark, r.csv_path)
    assert back.columns == ["Mcc", "Description"]
    table = table_scan(spark, r.table_path).select(F.col("merchant_id").cast("string"), "description")
    assert _same_multiset(back, table)


def test_command_line_runs_a_named_query(spark, data_root, scratch):
    from cardledger.cli import find_query, main

    assert find_query("fraud_by_location").__name__ == "fraud_by_location"
    assert find_query("load_all_tables").__module__ == "cardledger.plans.ingest"
    main(["fraud_ratio", f"{data_root}/sf0.001", "--out", f"{scratch}/ratio"])
    assert table_scan(spark, f"{scratch}/ratio").columns == ["fraudulent", "non_fraudulent", "percentage"]


def test_integrity_gate_blocks_without_reject_path(spark, data_root):
    import pytest

    from cardledger.plans.ingest import IntegrityError, write_integrity_report

    run = new_run_dir(spark, "law-test")
    with pytest.raises(IntegrityError):
        write_integrity_report(spark, f"{data_root}/odd", f"{run}/violations", reject_path=False)
    report = write_integrity_report(spark, f"{data_root}/odd", f"{run}/violations-kept", reject_path=True)
    assert report.where("rule = 'primary_key'").count() > 0
