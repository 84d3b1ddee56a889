"""Parsers on hand-built rows, including malformed values."""

import datetime as dt
from decimal import Decimal


from cardledger.functions import (
    decimal_money, integer_key, is_decimal_money, is_json_document, is_month_text, is_timestamp_text, is_whole_money, json_object_entries,
    month_start, padded_month_name, partition_year, timestamp_text_date, whole_money,
)


def test_money(spark):
    rows = [("$12.50",), (" $-77.00",), ("$1,204.00",), ("$12.3.4",), ("12 USD",), ("--",), ("$",),
            (None,), ("\t$12.75\n",), ("$99999999999999999.00",), ("$ 3100",), ("$12k",), ("12.",), ("$9999999999",)]
    out = spark.createDataFrame(rows, "v string").select(
        "v", is_decimal_money("v").alias("dec_ok"), decimal_money("v").alias("dec"),
        is_whole_money("v").alias("int_ok"), whole_money("v").alias("int")).collect()
    got = {r.v: (r.dec_ok, r.dec, r.int_ok) for r in out}
    assert got["$12.50"] == (True, Decimal("12.50"), False)
    assert got[" $-77.00"] == (True, Decimal("-77.00"), False)
    for junk in ["$1,204.00", "$12.3.4", "12 USD", "--", "$", "$12k"]:
        assert got[junk][0] is False and got[junk][1] is None and got[junk][2] is False
    assert got["$ 3100"] == (True, Decimal("3100.00"), True)
    assert got["12."] == (True, Decimal("12.00"), False)
    assert got["$9999999999"][2] is False  # does not fit an INT
    assert got["\t$12.75\n"] == (True, Decimal("12.75"), False)
    assert got["$99999999999999999.00"] == (False, None, False)  # does not fit the money type
    assert got[None][1] is None  # NULL stays NULL; callers test validity only on non-NULL text


def test_timestamps_and_months(spark):
    rows = [("2015-02-28 10:00:00",), ("2015-02-30 10:00:00",), ("unknown",), (" 2014-07-20 23:59:59 ",),
            ("2014-07-20 24:00:00",), ("2014-7-20 10:00:00",), (None,)]
    out = {r.v: (r.ok, r.d) for r in spark.createDataFrame(rows, "v string").select(
        "v", is_timestamp_text("v").alias("ok"), timestamp_text_date("v").alias("d")).collect()}
    assert out["2015-02-28 10:00:00"] == (True, dt.date(2015, 2, 28))
    assert out["2015-02-30 10:00:00"][0] is False
    assert out["unknown"][0] is False
    assert out[" 2014-07-20 23:59:59 "] == (True, dt.date(2014, 7, 20))
    assert out["2014-07-20 24:00:00"][0] is False
    assert out["2014-7-20 10:00:00"][0] is False
    months = spark.createDataFrame([("01/2025",), ("13/2020",), ("1/2020",), ("00/0000",)], "v string").select(
        "v", is_month_text("v").alias("ok"), month_start("v").alias("d")).collect()
    assert {r.v: r.ok for r in months} == {"01/2025": True, "13/2020": False, "1/2020": False, "00/0000": False}
    assert [r.d for r in months if r.v == "01/2025"] == [dt.date(2025, 1, 1)]


def test_partition_year_and_month_name(spark):
    df = spark.createDataFrame([(dt.date(2014, 5, 3),), (dt.date(2021, 1, 1),), (dt.date(2020, 9, 9),)], "d date")
    out = df.select(partition_year("d").alias("y"), padded_month_name("d").alias("m")).collect()
    assert [r.y for r in out] == [2014, 2020, 2020]
    assert [r.m for r in out] == ["may      ", "january  ", "september"]


def test_integer_keys(spark):
    out = spark.createDataFrame([("123",), ("-5",), ("tx-123",), ("",), ("12a",), ("99999999999999999999",)],
                                "k string").select("k", integer_key("k").alias("v")).collect()
    assert {r.k: r.v for r in out} == {"123": 123, "-5": -5, "tx-123": None, "": None, "12a": None,
                                       "99999999999999999999": None}


def test_entries_come_from_whole_documents_only(spark):
    """Documents with text after their end, or cut off, are made up for the test."""
    whole = ['{"target": {"1": "Yes", "1": "No"}}', ' {"target": {"2": null}} \n']
    broken = ['{"target": {"3": "Yes"}} and more', '{"target": {"3": "Yes"}}, {"target": {"4": "No"}}', '{"target": {"3": "Yes"}', "",
              '{"target": {"3": "Yes"}}]', '{"target": {"3": "Yes"}}] , {"a": 1}', '{"target": {"3": "Yes"}}} , {{"a": 1}', None]
    docs = spark.createDataFrame([(d,) for d in whole + broken], "payload string")
    assert docs.where(is_json_document("payload")).count() == len(whole)
    found = docs.select(json_object_entries("payload", "target")).collect()
    assert sorted(map(tuple, found)) == [(0, "1", "Yes"), (0, "2", None), (1, "1", "No")]
