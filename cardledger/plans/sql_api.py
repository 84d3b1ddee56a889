"""Names for SQL users: the five tables, three views and three summaries.

Views are temporary views over the clean tables. The summaries are SQL table
functions taking one id, for example `SELECT * FROM get_profile_summary(1007)`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators import reports
from cardledger.plans.layout import store_transactions
from cardledger.plans.storage import new_run_dir
from cardledger.plans.tables import Tables

VIEWS = ["fraud_transactions", "big_transactions", "wealthy_customers"]

# Each function selects the rows of one id from the summary of all.
SUMMARIES = {
    "get_monthly_summary": ("user_monthly_summary", "client_id"),
    "get_profile_summary": ("user_profile_summary", "id"),
    "get_card_usage_stats": ("card_usage_stats", "card_id"),
}


def register_sql_api(spark: SparkSession, tables: Tables) -> list[str]:
    """Register tables, views and summary functions in the session; returns the names."""
    for name in ["users", "cards", "transactions", "fraud_labels", "merchants"]:
        getattr(tables, name).createOrReplaceTempView(name)
    reports.fraud_transactions(tables.fraud_labels, tables.transactions, tables.users) \
        .createOrReplaceTempView("fraud_transactions")
    reports.big_transactions(tables.transactions, tables.users, tables.merchants) \
        .createOrReplaceTempView("big_transactions")
    reports.wealthy_customers(tables.users).createOrReplaceTempView("wealthy_customers")
    summaries = {
        "user_monthly_summary": reports.user_monthly_summary(tables.transactions),
        "user_profile_summary": reports.user_profile_summary(tables.users, tables.transactions),
        "card_usage_stats": reports.card_usage_stats(tables.cards, tables.transactions),
    }
    for name, (summary, key) in SUMMARIES.items():
        df = summaries[summary]
        df.createOrReplaceTempView(summary)
        columns = ", ".join(f"{c} {t}" for c, t in df.dtypes)
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(wanted BIGINT) RETURNS TABLE ({columns}) "
                  f"RETURN SELECT * FROM {summary} WHERE {key} = wanted")
    return VIEWS + list(SUMMARIES)


def sql_api_catalog(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Register the SQL names over clean tables and report each view's row count.

    One row per registered name: name, kind (view or function) and, for views,
    the number of rows it returns; functions report how many ids they serve.
    """
    # Every name reads these tables anew, so they are cleaned and stored once.
    raw, warehouse = Tables.from_raw(spark, raw_dir), new_run_dir(spark, "sql-api")
    store_transactions(raw, f"{warehouse}/transactions")
    for name in ("users", "cards", "fraud_labels", "merchants"):
        getattr(raw, name).write.parquet(f"{warehouse}/{name}")
    register_sql_api(spark, Tables.from_warehouse(spark, warehouse))
    parts = [spark.sql(f"SELECT '{v}' AS name, 'view' AS kind, count(*) AS n_rows FROM {v}") for v in VIEWS]
    parts += [spark.sql(f"SELECT '{name}' AS name, 'function' AS kind, count(DISTINCT {key}) AS n_rows FROM {summary}")
              for name, (summary, key) in SUMMARIES.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("n_rows", F.col("n_rows").cast("bigint"))
