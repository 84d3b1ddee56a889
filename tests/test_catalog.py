"""Published SQL names, as other sessions on the same catalog find them."""

from cardledger.operators import reports
from cardledger.plans.catalog import count_published, publish_catalog, refresh_yearly_spending
from cardledger.plans.tables import Tables


def _counts(spark, database):
    return {r.object_name: r.n_rows for r in count_published(spark.newSession(), database).collect()}


def test_names_outlast_the_session(spark, data_root, scratch):
    tables, db = Tables.from_raw(spark, f"{data_root}/odd"), "published_test"
    publish_catalog(spark, tables, db, scratch)
    later = spark.newSession()
    later.sql(f"USE {db}")
    tx, users, cards = tables.transactions, tables.users, tables.cards
    expected = {
        "users": users, "cards": cards, "transactions": tx, "fraud_labels": tables.fraud_labels, "merchants": tables.merchants,
        "client_yearly_spending": reports.client_yearly_spending(tx), "wealthy_customers": reports.wealthy_customers(users),
        "fraud_transactions": reports.fraud_transactions(tables.fraud_labels, tx, users),
        "big_transactions": reports.big_transactions(tx, users, tables.merchants),
    }
    for name, df in expected.items():
        assert later.table(name).columns == df.columns, name
        assert sorted(map(repr, later.table(name).collect())) == sorted(map(repr, df.collect())), name
    summaries = {"get_monthly_summary": ("users", reports.user_monthly_summary(tx).join(users, tx.client_id == users.id, "left_semi")),
                 "get_profile_summary": ("users", reports.user_profile_summary(users, tx)),
                 "get_card_usage_stats": ("cards", reports.card_usage_stats(cards, tx))}
    for name, (ids, df) in summaries.items():
        called = later.sql(f"SELECT found.* FROM {ids} ids, LATERAL {name}(ids.id) found")
        assert called.dtypes == df.dtypes, name
        rows = df.collect()
        assert sorted(map(repr, called.collect())) == sorted(map(repr, rows)), name
        assert rows[0] in later.sql(f"SELECT * FROM {name}({rows[0][0]})").collect()

    before = _counts(spark, db)
    publish_catalog(spark, tables, db, scratch)
    assert _counts(spark, db) == before and len(before) == 12

    # A made-up charge in a year without any: views and functions show it at once, the summary after a refresh.
    client = users.first().id
    row = spark.table(f"{db}.transactions").limit(1).selectExpr(
        *[{"transaction_id": "-5L AS transaction_id", "client_id": f"{client}L AS client_id", "amount": "CAST(20000 AS DECIMAL(18,2)) AS amount",
           "transaction_date": "DATE'2031-05-01' AS transaction_date"}.get(c, c) for c in tx.columns])
    row.write.insertInto(f"{db}.transactions")
    after = _counts(spark, db)
    assert {name for name in after if after[name] != before[name]} >= {"transactions", "big_transactions", "get_monthly_summary"}
    assert after["client_yearly_spending"] == before["client_yearly_spending"]
    refresh_yearly_spending(spark, db)
    assert _counts(spark, db)["client_yearly_spending"] == before["client_yearly_spending"] + 1
