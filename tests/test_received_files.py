"""Loading the five tables from CSV and JSON files. All files here are made up for the test."""

import os

from pyspark.sql import functions as F

from cardledger.plans.ingest import load_all_tables_to, load_received_files
from cardledger.sources import files, read_raw, table_scan

USERS = '''id,current_age,retirement_age,birth_year,birth_month,gender,address,latitude,longitude,per_capita_income,yearly_income,total_debt,credit_score,num_credit_cards
1,40,66,1980,5,Female," 1 ""Elm"" Street,
Floor 2 ",1.5,-2.25,$10,$20,$30,700,2
2,NaN,66,1980,5,"NA",x,,1e2,"",null,$30,700,2
u-3,40,66,1980,5,Male,x,1,1,$1,$1,$1,700,2
4,40,66
5,40,66,1980,5,Male,x,1,1,$12k,$1,$1,700,2
'''
CARDS = '''id,user_id,card_brand,card_type,card_number,expires,cvv,has_chip,num_cards_issued,credit_limit,acct_open_date,year_pin_last_changed,card_on_dark_web
10,1,Visa,Debit,4000000000000001,12/2022,123,YES,1,$500,01/2010,2015,No
'''
TRANSACTIONS = '''id,date,client_id,card_id,amount,use_chip,merchant_id,merchant_city,merchant_state,zip,mcc,errors
100,2015-03-08 02:30:00,1,10,$-7.50,Chip Transaction,5,Rome,Italy,n/a,5411,
101,2015-03-08 02:30:00,1,10,$7.50,Chip Transaction,5,Rome,Italy,00123,54.5,
'''


def received(folder):
    for name, text in (("card_users", USERS), ("card_accounts", CARDS), ("card_txns", TRANSACTIONS)):
        with open(f"{folder}/{name}.csv", "w", newline="") as file:
            file.write(text)
    documents = {"label_batches/batch_id=1/received_at=2020-01-01 08%3A00%3A00": '{"target":\n {"100": "Yes", "100": " no ", "x": "No"}}\n',
                 "label_batches/batch_id=2/received_at=2020-01-02 08%3A00%3A00": '{"target": {"101": "Yes", "102": "N',
                 "label_batches/batch_id=3/received_at=2020-01-03 08%3A00%3A00": '{"target": {"103": "Yes"}} and more',
                 "mcc_code_files": '{"5411": " Grocery, \\"fresh\\" "}'}
    for place, text in documents.items():
        os.makedirs(f"{folder}/{place}")
        with open(f"{folder}/{place}/document.json", "w") as file:
            file.write(text)


def test_files_load_with_every_loss_on_record(spark, scratch):
    os.makedirs(f"{scratch}/in")
    received(f"{scratch}/in")
    profile = {(r.table_name, r.column_name): tuple(r)[2:] for r in load_received_files(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    assert profile["users", "address"] == ("string", 2, 2, 26)
    assert profile["users", "current_age"] == ("int", 2, 1, None)
    assert profile["users", "gender"] == ("string", 2, 1, 6)
    assert profile["transactions", "amount"] == ("decimal(18,2)", 1, 1, None)
    assert profile["fraud_labels", "fraud_label"] == ("string", 1, 1, 4)
    assert profile["merchants", "description"] == ("string", 1, 1, 18)
    first = table_scan(spark, f"{scratch}/out/users").where("id = 1").first()
    assert (first.address, first.latitude) == (' 1 "Elm" Street,\nFloor 2 ', 1.5)
    assert table_scan(spark, f"{scratch}/out/transactions").first().zip == "No zip"
    lost = {name: sorted(r.reason for r in table_scan(spark, f"{scratch}/out/_quarantine/{name}_unreadable").collect())
            for name in ("users", "transactions", "fraud_labels", "merchants")}
    assert lost == {"users": ["bad_line", "bad_type"], "transactions": ["bad_type"], "fraud_labels": ["bad_json", "bad_json"], "merchants": []}
    codes = spark.read.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).csv(f"{scratch}/out/_csv/mcc_codes")
    assert codes.columns == ["Mcc", "Description"]


def test_load_counts_include_what_cannot_be_read(spark, scratch):
    os.makedirs(f"{scratch}/in")
    received(f"{scratch}/in")
    counts = {r.table_name: tuple(r)[1:] for r in load_all_tables_to(spark, f"{scratch}/in", f"{scratch}/out", fmt="files").collect()}
    assert counts == {"users": (5, 2, 0, 3), "cards": (1, 1, 0, 0), "transactions": (2, 1, 0, 1),
                      "fraud_labels": (5, 1, 1, 3), "merchants": (1, 1, 0, 0)}


def test_document_times_do_not_depend_on_the_time_zone(spark, scratch):
    os.makedirs(f"{scratch}/in")
    received(f"{scratch}/in")
    docs = read_raw(spark, f"{scratch}/in", "label_batches", fmt="files")
    assert [str(r.received_at) for r in docs.select(F.col("received_at")).collect()] == ["2020-01-01 08:00:00"]


def test_a_load_parses_each_csv_file_once(spark, scratch, monkeypatch):
    parsed, parse = [], files._export_text
    monkeypatch.setattr(files, "_export_text", lambda spark, path, schema: parsed.append(path) or parse(spark, path, schema))
    os.makedirs(f"{scratch}/in")
    received(f"{scratch}/in")
    load_all_tables_to(spark, f"{scratch}/in", f"{scratch}/out", fmt="files")
    assert sorted(os.path.basename(p) for p in parsed) == ["card_accounts.csv", "card_txns.csv", "card_users.csv"]
