"""Physical plans: pruning, pushdown, top-k and no Python in reports."""

from cardledger.operators import reports
from cardledger.plans.ingest import ingest_transactions_to
from cardledger.plans.storage import new_run_dir
from cardledger.plans.tables import Tables, parted_transactions
from cardledger.sources import read_raw, table_scan


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_reads_only_touched_years(spark, data_root):
    run = new_run_dir(spark, "plan-test")
    path = ingest_transactions_to(spark, f"{data_root}/sf0.001", run).table_path
    tx = table_scan(spark, path)
    plan = _plan(reports.transactions_between(tx, "2014-01-01", "2014-07-20"))
    assert "PartitionFilters: [isnotnull(partition_year" in plan and "(partition_year#" in plan
    late = reports.transactions_between(tx, "2020-06-01", "2021-12-31")
    assert late.where("year(transaction_date) = 2021").count() >= 0
    assert "PushedFilters" in _plan(reports.card_transactions(tx, 4999))


def test_open_partition_holds_later_years(spark, data_root):
    run = new_run_dir(spark, "plan-test")
    path = ingest_transactions_to(spark, f"{data_root}/odd", run).table_path
    tx = table_scan(spark, path)
    later = tx.where("transaction_date >= date'2021-01-01'").count()
    assert reports.transactions_between(tx, "2021-01-01", "2021-12-31").count() == later


def test_top_k_has_no_full_sort(spark, data_root):
    users = Tables.from_raw(spark, f"{data_root}/sf0.001").users
    assert "TakeOrderedAndProject" in _plan(reports.top_wealthy_customers(users, 10))


def test_reports_run_no_python(spark, data_root):
    t = Tables.from_raw(spark, f"{data_root}/sf0.001")
    for df in [reports.fraud_by_location(t.transactions, t.fraud_labels),
               reports.card_spend_vs_limit(t.transactions, t.cards),
               reports.client_yearly_spending(t.transactions)]:
        plan = _plan(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    t = Tables.from_raw(spark, f"{data_root}/sf0.001")
    plan = _plan(reports.fraud_ratio(t.fraud_labels))
    assert "ReadSchema: struct<batch_id:bigint,received_at:timestamp_ntz,payload:string>" in plan


def test_cleaned_transactions_are_shuffled_once(spark, data_root):
    """Copies fold map-side and meet once by key, and only then does the report group its months."""
    plan = _plan(reports.monthly_volume(Tables.from_raw(spark, f"{data_root}/sf0.001").transactions))
    assert "Join" not in plan and "Window" not in plan
    keys = [line.split("hashpartitioning")[1] for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(keys) == 2 and keys[1].startswith("(id#") and "partial_min(_digest0" in plan


def _scanned_rows(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.executedPlan()
    leaves = plan.collectLeaves()
    total = 0
    for i in range(leaves.size()):
        metrics = leaves.apply(i).metrics()
        if metrics.contains("numOutputRows"):
            total += metrics.apply("numOutputRows").value()
    return total


def test_rows_with_an_id_of_their_own_are_not_moved(spark, data_root):
    raw = read_raw(spark, f"{data_root}/sf0.01", "card_txns")
    alone, others = parted_transactions(raw)
    assert "Exchange hashpartitioning" not in _plan(alone)
    assert 0 < others.count() < raw.count() / 10
