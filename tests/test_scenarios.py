"""Named scenarios of the rules and reports, on small made-up tables."""

import datetime as dt
from decimal import Decimal

import pytest

from cardledger.operators import alerts, reports
from cardledger.schemas import CARDS, CHARGE_REQUESTS, FRAUD_LABELS, TRANSACTIONS, USERS

T0 = dt.datetime(2025, 9, 21, 12, 0, 0)


def _card(card_id, limit):
    return (card_id, 797, "Visa", "Credit", 4000000000000000 + card_id, None, 1, "YES", 1, limit, None, 2015, "No")


def _history(spark, rows):
    return spark.createDataFrame(
        [(i, dt.date(2019, 1, 1), 797, card, None if a is None else Decimal(a), "Chip", 1, "X", "CA", "1", 1, 2019)
         for i, (card, a) in enumerate(rows)], TRANSACTIONS)


def _requests(spark, card, amounts):
    return spark.createDataFrame(
        [(100 + i, T0 + dt.timedelta(minutes=i), T0.date(), 797, card, None if a is None else Decimal(a), "Chip",
          1, "X", "CA", "1", 1) for i, a in enumerate(amounts)], CHARGE_REQUESTS)


def _decisions(df):
    return [(r.accepted, r.spent_before) for r in df.orderBy("request_id").collect()]


def test_fraud_ratio_counts_exact_labels(spark):
    labels = spark.createDataFrame([(1, "Yes"), (2, "No"), (3, "No"), (4, "No"), (5, "No"), (6, "yes"), (7, None)],
                                   FRAUD_LABELS)
    assert tuple(reports.fraud_ratio(labels).first()) == (1, 4, 25.0)
    only_yes = spark.createDataFrame([(1, "Yes")], FRAUD_LABELS)
    assert tuple(reports.fraud_ratio(only_yes).first()) == (1, 0, None)


def test_big_transactions_threshold_is_strict(spark):
    tx = spark.createDataFrame(
        [(i, dt.date(2016, 1, 1), 999, 1, Decimal(a), "Chip", 77, "X", "CA", "1", 1, 2016)
         for i, a in enumerate(["10000.00", "10000.01", "-20000.00"])], TRANSACTIONS)
    users = spark.createDataFrame([], USERS)
    merchants = spark.createDataFrame([], "merchant_id long, description string")
    got = reports.big_transactions(tx, users, merchants).collect()
    assert [(r.transaction_id, r.id, r.description) for r in got] == [(1, None, None)]


def test_wealth_order_puts_unknown_income_first(spark):
    users = spark.createDataFrame(
        [(i, 30, 65, 1990, 1, "Male", "a", 0.0, 0.0, 1, inc, 0, 700, 1) for i, inc in [(1, 5), (2, None), (3, 9)]],
        USERS)
    assert [r.yearly_income for r in reports.wealthy_customers(users).collect()] == [None, 9, 5]
    assert [r.id for r in reports.top_wealthy_customers(users, 2).collect()] == [2, 3]


def test_month_of_year_pools_years(spark):
    tx = spark.createDataFrame(
        [(1, dt.date(2014, 5, 3), 1, 1, Decimal("1.00"), None, None, None, None, None, None, 2014),
         (2, dt.date(2015, 5, 9), 1, 1, Decimal("2.00"), None, None, None, None, None, None, 2015)], TRANSACTIONS)
    assert [tuple(r) for r in reports.month_of_year_volume(tx).collect()] == [(5, "may      ", Decimal("3.00"))]


def test_card_without_transactions(spark):
    cards = spark.createDataFrame([_card(1, 500), _card(2, 500)], CARDS)
    tx = _history(spark, [(1, "10.00")])
    exposure = {r.card_id: r.total_spent for r in reports.card_exposure(tx, cards).collect()}
    assert exposure == {1: Decimal("10.00"), 2: Decimal("0.00")}
    assert [r.card_id for r in reports.card_usage_stats(cards, tx).collect()] == [1]


def test_unknown_merchants_keep_repeats_and_nulls(spark):
    tx = spark.createDataFrame(
        [(i, dt.date(2016, 1, 1), 1, 1, None, None, m, None, None, None, None, 2016)
         for i, m in enumerate([1, 9, 9, None])], TRANSACTIONS)
    codes = spark.createDataFrame([(1, "known")], "merchant_id long, description string")
    assert sorted((r.merchant_id is None, r.merchant_id) for r in
                  reports.missing_merchant_codes(tx, codes).collect()) == [(False, 9), (False, 9), (True, None)]


def test_new_yes_label_raises_one_alert(spark):
    new = spark.createDataFrame([(419, "Yes", T0), (420, "yes", T0), (421, "No", T0)],
                                "transaction_id long, fraud_label string, received_at timestamp_ntz")
    got = alerts.fraud_alerts(new).collect()
    assert [(r.alert_id, r.transaction_id, r.alert_message) for r in got] == [
        (419, 419, "Fraudulent Transaction Detected")]
    assert alerts.fraud_alerts(new, alerts.fraud_alerts(new)).count() == 0


def test_fraud_transactions_name_the_customer(spark):
    day = dt.date(2015, 1, 1)
    tx = spark.createDataFrame([(1, day, 10, 5, 7), (2, day, 11, 5, 7), (3, day, 12, 5, 8), (4, day, 13, 5, None)],
                               "transaction_id long, transaction_date date, amount int, card_id long, client_id long")
    labels = spark.createDataFrame([(1, "Yes"), (2, "yes"), (3, "Yes"), (4, "Yes"), (9, "Yes")], "transaction_id long, fraud_label string")
    users = spark.createDataFrame([(7, "1 Elm Street")], "id long, address string")
    assert [tuple(r) for r in reports.fraud_transactions(labels, tx, users).collect()] == [(1, day, 10, 5, 7, "1 Elm Street")]
