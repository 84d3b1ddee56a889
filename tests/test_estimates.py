"""Queries without an exact answer: the approximate count and the fraud score."""

from pyspark.sql import Observation
from pyspark.sql import functions as F

from cardledger.operators import model as fm
from cardledger.operators import reports
from cardledger.plans.model import labelled_features
from cardledger.plans.sql_api import register_sql_api
from cardledger.plans.tables import Tables


def test_active_cards_within_five_percent(spark, data_root):
    tx = Tables.from_raw(spark, f"{data_root}/sf0.01").transactions
    approx = {r.month: r.active_cards for r in reports.active_cards_monthly_approx(tx).collect()}
    exact = {r.month: r.n for r in tx.where("card_id IS NOT NULL").groupBy(
        F.trunc("transaction_date", "month").alias("month")).agg(F.countDistinct("card_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(approx[m] - n) <= 0.05 * n


def test_fraud_model_beats_chance_on_held_out_rows(spark, data_root):
    examples = labelled_features(Tables.from_raw(spark, f"{data_root}/sf0.01")).where("label IS NOT NULL")
    test = fm.holdout_flag(0.3)
    model = fm.train_fraud_model(examples.where(~test), max_iter=30)
    assert fm.holdout_auc(model, examples.where(test)) > 0.6


def test_fraud_model_scores_after_the_session_has_observed_a_frame(spark):
    """Appending to a table observes the appended rows. The examples are made up for this test."""
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    number = F.col("id").cast("double")
    examples = spark.range(40).select(
        F.col("id").alias("transaction_id"), F.lit(2015).alias("partition_year"), F.lit("2015-01-01").cast("date").alias("transaction_date"),
        (F.col("id") % 2).cast("double").alias("label"), *((F.col("id") % 3).cast("string").alias(c) for c in fm.CATEGORICAL),
        *(number.alias(c) for c in fm.NUMERIC))
    scores = fm.score(fm.train_fraud_model(examples, max_iter=3), examples).collect()
    assert len(scores) == 40 and all(0 <= r.fraud_score <= 1 for r in scores)


def test_sql_functions_equal_operators(spark, data_root):
    t = Tables.from_raw(spark, f"{data_root}/sf0.001")
    register_sql_api(spark, t)
    uid = t.transactions.where("client_id IS NOT NULL").select("client_id").first()[0]
    via_sql = sorted(tuple(r) for r in spark.sql(f"SELECT * FROM get_profile_summary({uid})").collect())
    via_df = sorted(tuple(r) for r in reports.user_profile_summary(t.users, t.transactions, uid).collect())
    assert via_sql == via_df
    via_sql = sorted(tuple(r) for r in spark.sql(f"SELECT * FROM get_monthly_summary({uid})").collect())
    via_df = sorted(tuple(r) for r in reports.user_monthly_summary(t.transactions, uid).collect())
    assert via_sql == via_df
    assert spark.sql("SELECT count(*) FROM wealthy_customers").first()[0] == t.users.count()


def test_card_velocity_equals_brute_force(spark):
    """Trailing-window counts against a plain double loop, on made-up charge times."""
    import datetime as dt
    import random

    rng = random.Random(3)
    t0 = dt.datetime(2016, 3, 1)
    rows = []
    for i in range(400):
        card = 1 if i % 2 else rng.randint(2, 4)  # card 1 is hot
        at = t0 + dt.timedelta(seconds=rng.choice([rng.randint(0, 30_000), 3600, 7200, 7199, 10_800]))
        rows.append((i, at.strftime("%Y-%m-%d %H:%M:%S"), card, 2016))
    loaded = spark.createDataFrame(rows, "id long, date string, card_id long, partition_year int")
    times = {i: dt.datetime.strptime(d, "%Y-%m-%d %H:%M:%S") for i, d, _, _ in rows}
    expected = {}
    for i, _, card, _ in rows:
        expected[i] = sum(1 for j, _, c, _ in rows
                          if c == card and times[i] - dt.timedelta(hours=1) < times[j] <= times[i])
    for slices in (1, 2, 4, 6):
        got = {r.transaction_id: r.charges_in_window
               for r in reports.card_velocity(loaded, 3600, 1, slices).collect()}
        assert got == expected
