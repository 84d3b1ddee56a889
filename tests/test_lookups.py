"""Lookups against plain filters over the whole table, and how much of the table one lookup reads."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardledger.plans import lookups
from cardledger.plans.tables import Tables
from cardledger.sources import table_scan


def _plain_answers(tx, asked):
    answers = {}
    for column, value in asked:
        rows = [r for r in tx if r[column] == value]
        amounts = [r.amount for r in rows if r.amount is not None]
        dates = [r.transaction_date for r in rows]
        answers[column, value] = (len(rows), sum(amounts) if amounts else None, min(dates, default=None), max(dates, default=None))
    return answers


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_answers_equal_plain_filters(spark, data_root, folder):
    t = Tables.from_raw(spark, f"{data_root}/{folder}")
    tx = t.transactions.collect()
    asked = {(c, r[c]) for c in ("client_id", "card_id") for r in t.charge_requests.collect() if r[c] is not None}
    asked |= {("transaction_id", r.transaction_id) for r in t.fraud_labels.collect() if r.fraud_label == "Yes"}
    found = lookups.answer_lookups(spark, f"{data_root}/{folder}")
    assert found.columns == ["lookup_column", "lookup_value", "n_rows", "total_amount", "first_date", "last_date"]
    rows = found.collect()
    assert len(rows) == len(asked)
    assert {(r[0], r[1]): tuple(r)[2:] for r in rows} == _plain_answers(tx, asked)
    assert any(r.n_rows == 0 for r in rows) and any(r.n_rows > 1 for r in rows)


def test_lookups_read_little_and_stay_complete_after_appends(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(lookups, "ROW_GROUP_BYTES", 1 << 14)
    tx = Tables.from_raw(spark, f"{data_root}/sf0.01").transactions
    path, late = f"{scratch}/transactions", F.col("transaction_date") >= "2019-01-01"
    lookups.store_for_lookups(tx.where(~late), path)
    lookups.store_for_lookups(tx.where(late), path)
    stored = table_scan(spark, path)
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, tx.select(stored.columns).collect()))
    total = stored.count()
    for column in lookups.LOOKUP_COLUMNS:
        value, n = stored.groupBy(column).count().where(f"{column} IS NOT NULL").orderBy("count", column).first()
        found = lookups.look_up(spark, path, column, value)
        assert found.count() == n
        assert rows_scanned(found) < total / 4


def rows_scanned(df):
    """Rows that the Parquet scan of a plan hands on, from its metric."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    leaves = execution.executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_an_empty_table_can_be_stored(spark, data_root, scratch):
    tx = Tables.from_raw(spark, f"{data_root}/sf0.001").transactions.limit(0)
    lookups.store_for_lookups(tx, f"{scratch}/none")
    asked = spark.createDataFrame([("card_id", 5), ("card_id", 5), ("card_id", None)], "lookup_column string, lookup_value long")
    assert list(map(tuple, lookups.answer(tx, asked).collect())) == [("card_id", 5, 0, None, None, None)]
