"""Cleaning undoes dirtying: clean rows written out the way the exports are
dirty come back unchanged, and every planted defect is rejected for its reason.

All rows here are made up for the test.
"""

import datetime as dt
import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardledger.operators import cleaning
from cardledger.schemas import RAW_CARDS, RAW_CODE_FILES, RAW_LABEL_BATCHES, RAW_TRANSACTIONS


def _dirty_amount(rng, value: Decimal) -> str:
    text = f"${value:.2f}" if value >= 0 else f"$-{-value:.2f}"
    return rng.choice([text, f" {text}", f"{text} ", text.replace("$", "$$", 1) if rng.random() < 0.2 else text])


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_transactions_round_trip(spark, seed):
    rng = random.Random(seed)
    clean, raw, planted = [], [], {}
    for i in range(300):
        tid = 9_000_000 + i
        d = dt.datetime(2010, 1, 1) + dt.timedelta(minutes=rng.randint(0, 5_000_000))
        amount = Decimal(rng.randint(-50_000, 500_000)) / 100
        state = rng.choice(["CA", None, "Italy"])
        z = None if state is None else f"{rng.randint(0, 99999):05d}"
        row = (tid, d.strftime("%Y-%m-%d %H:%M:%S"), 7, 11, _dirty_amount(rng, amount), "Chip Transaction",
               123, "ONLINE" if state is None else "Town", state, z, 5411, None)
        raw.append(row)
        if rng.random() < 0.1:
            raw.append(row)  # exact repeat: loaded once
        clean.append((tid, d.date(), 7, 11, amount, "Chip Transaction", 123, "ONLINE" if state is None else "Town",
                      state or "No State", z or "No zip", 5411, min(d.year, 2020)))
    junk = {"bad_amount": ["$1,204.00", "12 USD", "--", "$"], "bad_date": ["2015-02-30 10:00:00", "unknown", None],
            "date_before_2010": ["2009-12-31 23:59:59"]}
    k = 0
    for reason, values in junk.items():
        for v in values:
            k += 1
            date = v if reason != "bad_amount" else "2015-01-01 00:00:00"
            amount = v if reason == "bad_amount" else "$1.00"
            raw.append((8_000_000 + k, date, 7, 11, amount, "Chip Transaction", 1, "X", "CA", "1", 1, None))
            planted[8_000_000 + k] = reason
    # Two different rows sharing an id in one year: both rejected.
    for amount in ("$1.00", "$2.00"):
        raw.append((7_000_001, "2016-05-05 10:00:00", 7, 11, amount, "Swipe Transaction", 1, "X", "CA", "1", 1, None))
    planted[7_000_001] = "repeated_key"
    # The same id in two different years is legal.
    raw.append((7_000_002, "2016-05-05 10:00:00", 7, 11, "$3.00", "Swipe Transaction", 1, "X", "CA", "1", 1, None))
    raw.append((7_000_002, "2017-05-05 10:00:00", 7, 11, "$4.00", "Swipe Transaction", 1, "X", "CA", "1", 1, None))
    classified = cleaning.classify_transactions(spark.createDataFrame(raw, RAW_TRANSACTIONS))
    loaded = cleaning.transactions_table(classified).where(F.col("transaction_id") >= 9_000_000)
    assert sorted(tuple(r) for r in loaded.collect()) == sorted(clean)
    reasons = {r.id: r.reason for r in cleaning.rejected_units(classified).collect()}
    assert reasons == planted
    assert cleaning.transactions_table(classified).where(F.col("transaction_id") == 7_000_002).count() == 2
    counts = cleaning.load_counts(classified, "transactions").first()
    assert counts.rows_read == len(raw)
    assert counts.rows_read == counts.rows_loaded + counts.rows_repeated + counts.rows_rejected


def test_labels_round_trip(spark):
    t = dt.datetime(2020, 4, 1)
    docs = [
        (1, t, json.dumps({"target": {"10": "Yes", "11": "No", "tx-12": "No"}})),
        # a key repeated inside one document keeps its last occurrence
        (2, t + dt.timedelta(days=1), '{"target": {"20": "No", "20": "Yes", "21": null}}'),
        # a later delivery of 10 is a repeat, even when it changes the label
        (3, t + dt.timedelta(days=2), json.dumps({"target": {"10": "No", "30": " yes"}})),
        # an earlier document with a higher batch id wins over batch 1
        (4, t - dt.timedelta(days=1), json.dumps({"target": {"11": "Yes"}})),
    ]
    classified = cleaning.classify_labels(spark.createDataFrame(docs, RAW_LABEL_BATCHES))
    table = {r.transaction_id: r.fraud_label for r in cleaning.labels_table(classified).collect()}
    assert table == {10: "Yes", 11: "Yes", 20: "Yes", 21: None, 30: " yes"}
    reasons = sorted((r.key, r.reason) for r in classified.where("reason IS NOT NULL").collect())
    assert reasons == [("10", "repeated_key"), ("11", "repeated_key"), ("20", "superseded_in_document"),
                       ("tx-12", "bad_key")]
    counts = cleaning.load_counts(classified, "fraud_labels").first()
    assert (counts.rows_read, counts.rows_loaded, counts.rows_repeated, counts.rows_rejected) == (9, 5, 3, 1)


def test_codes_round_trip(spark):
    files = [
        (1, dt.datetime(2019, 1, 1), '{"5411": " Grocery, \\"fresh\\" ", "5411": "Grocery stores", "abc": "x"}'),
        (2, dt.datetime(2019, 6, 1), json.dumps({"5812": "Café — restaurants", "5411": "Supermarkets"})),
    ]
    classified = cleaning.classify_codes(spark.createDataFrame(files, RAW_CODE_FILES))
    table = {r.merchant_id: r.description for r in cleaning.merchants_table(classified).collect()}
    assert table == {5411: "Supermarkets", 5812: "Café — restaurants"}
    assert {r.code for r in cleaning.rejected_units(classified).collect()} == {"abc"}


def test_hot_copies_and_hot_keys(spark):
    """A row repeated thousands of times and an id shared by many different rows."""
    base = (1, "2016-01-01 10:00:00", 7, 11, "$5.00", "Chip Transaction", 1, "X", "CA", "1", 1, None)
    raw = [base] * 5000
    raw += [(2, "2016-01-01 10:00:00", 7, 11, f"${i}.00", "Chip Transaction", 1, "X", "CA", "1", 1, None)
            for i in range(3000)]
    raw += [(3, "2016-01-01 10:00:00", 7, 11, "$1.00", "Chip Transaction", 1, "X", "CA", "1", 1, None)]
    classified = cleaning.classify_transactions(spark.createDataFrame(raw, RAW_TRANSACTIONS))
    got = {(r.id, r.reason): (r.units, r.copies) for r in classified.groupBy("id", "reason").agg(
        F.count(F.lit(1)).alias("units"), F.sum("n_copies").alias("copies")).collect()}
    assert got == {(1, None): (1, 5000), (2, "repeated_key"): (3000, 3000), (3, None): (1, 1)}


def test_a_card_number_shared_with_a_rejected_row_is_shared(spark):
    def card(id_, number, limit="$5", expires="12/2022"):
        return (id_, 7, "Visa", "Debit", number, expires, 123, "YES", 1, limit, "01/2010", 2015, "No")

    raw = [card(1, 4001), card(2, 4001, limit="none"), card(3, 4003), card(4, None), card(5, None), card(6, 4006), card(6, 4007, expires="2022")]
    classified = cleaning.classify_cards(spark.createDataFrame(raw, RAW_CARDS))
    assert sorted((r.id, r.reason or "") for r in classified.collect()) == [
        (1, "repeated_card_number"), (2, "bad_money"), (3, ""), (4, "null_card_number"), (5, "null_card_number"),
        (6, "bad_month"), (6, "repeated_key")]
