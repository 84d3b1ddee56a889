"""SQL names that outlast the session: tables, views and functions in the catalog.

`register_sql_api` names things for one session. The names published here stay, so that
later sessions on the same catalog query them without cleaning or loading anything.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from cardledger.operators import reports
from cardledger.plans.storage import new_version
from cardledger.plans.tables import Tables

DATABASE = "cardledger"
SUMMARY = "client_yearly_spending"
TABLES = ("users", "cards", "transactions", "fraud_labels", "merchants", SUMMARY)

# The catalog keeps views and functions as text; `{db}` is the database that holds the tables.
VIEWS = {
    "fraud_transactions": """
        SELECT t.transaction_id, t.transaction_date, t.amount, t.card_id, u.id, u.address
        FROM {db}.fraud_labels l JOIN {db}.transactions t USING (transaction_id) JOIN {db}.users u ON t.client_id = u.id
        WHERE l.fraud_label = 'Yes'""",
    "big_transactions": """
        SELECT u.id, t.transaction_id, t.transaction_date, t.amount, t.merchant_city, t.merchant_state, t.zip, m.description
        FROM {db}.transactions t LEFT JOIN {db}.users u ON t.client_id = u.id LEFT JOIN {db}.merchants m ON t.merchant_id = m.merchant_id
        WHERE t.amount > 10000 ORDER BY t.amount DESC, t.transaction_id, t.transaction_date""",
    "wealthy_customers": """
        SELECT id, gender, address, per_capita_income, yearly_income FROM {db}.users ORDER BY yearly_income DESC NULLS FIRST, id""",
}
# Per function: the table whose ids it takes, the columns it returns and its rows, the first column being the id.
# The id's filter reaches the scan of transactions; called for many ids at once, transactions are summed up once.
FUNCTIONS = {
    "get_monthly_summary": ("users", "client_id BIGINT, month DATE, total_spent DECIMAL(28,2)", """
        SELECT client_id, trunc(transaction_date, 'month') AS month, CAST(sum(amount) AS DECIMAL(28,2)) AS total_spent
        FROM {db}.transactions GROUP BY client_id, trunc(transaction_date, 'month')"""),
    "get_profile_summary": ("users", "id BIGINT, gender STRING, address STRING, total_transactions BIGINT, total_amount DECIMAL(28,2)", """
        SELECT u.id, u.gender, u.address, t.n, t.amount
        FROM (SELECT client_id, count(*) AS n, CAST(sum(amount) AS DECIMAL(28,2)) AS amount FROM {db}.transactions GROUP BY client_id) t
        JOIN {db}.users u ON u.id = t.client_id"""),
    "get_card_usage_stats": ("cards", "card_id BIGINT, card_type STRING, expires DATE, credit_limit INT, total_transactions BIGINT, "
                                      "total_spent DECIMAL(28,2)", """
        SELECT c.id AS card_id, c.card_type, c.expires, c.credit_limit, t.n, t.amount
        FROM (SELECT card_id, count(*) AS n, CAST(sum(amount) AS DECIMAL(28,2)) AS amount FROM {db}.transactions GROUP BY card_id) t
        JOIN {db}.cards c ON c.id = t.card_id"""),
}


def _written(spark: SparkSession, df: DataFrame, database: str, name: str) -> str:
    path = new_version(f"{spark.catalog.getDatabase(database).locationUri}/{name}")
    df.write.parquet(path)
    return path


def _name_table(spark: SparkSession, database: str, name: str, path: str) -> None:
    """Let the name stand for the files in `path`. Queries that have begun finish on the version they have opened."""
    table = f"{database}.{name}"
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=path, source="parquet", schema=spark.read.parquet(path).schema)


def publish_catalog(spark: SparkSession, tables: Tables, database: str = DATABASE, location: str | None = None) -> None:
    """Store the five tables and the yearly summary, and give them, the views and the functions lasting names.

    A new database is placed at `location`, or else in the session's warehouse. Publishing again
    writes new versions of all tables first and then switches the names over, so a run that fails
    while writing leaves readers on the old tables. Old versions are kept. Rows inserted into
    the tables since are replaced by what `tables` holds.
    """
    at = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{at}")
    # By year and date, so that the files' statistics lead to the dates that a query asks for.
    frames = {name: getattr(tables, name) for name in TABLES if name != SUMMARY}
    frames["transactions"] = frames["transactions"].hint("rebalance", F.col("partition_year")).sortWithinPartitions("transaction_date")
    paths = {name: _written(spark, df, database, name) for name, df in frames.items()}
    yearly = reports.client_yearly_spending(spark.read.parquet(paths["transactions"]))
    paths[SUMMARY] = _written(spark, yearly, database, SUMMARY)
    for name, path in paths.items():
        _name_table(spark, database, name, path)
    for name, query in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query.format(db=database)}")
    for name, (_, columns, query) in FUNCTIONS.items():
        key = columns.split()[0]
        spark.sql(f"CREATE OR REPLACE FUNCTION {database}.{name}(wanted BIGINT) RETURNS TABLE ({columns}) "
                  f"RETURN SELECT * FROM ({query.format(db=database)}) WHERE {key} = wanted")


def refresh_yearly_spending(spark: SparkSession, database: str = DATABASE) -> None:
    """Bring the stored yearly summary up to date with the published transactions."""
    yearly = reports.client_yearly_spending(spark.table(f"{database}.transactions"))
    _name_table(spark, database, SUMMARY, _written(spark, yearly, database, SUMMARY))


def count_published(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """Every published name with its type and the rows it returns; functions are called for every id they can take."""
    spark.sql(f"USE {database}")  # Functions that return tables are called without their database.
    counts = [f"SELECT '{name}' AS object_name, '{kind}' AS object_type, count(*) AS n_rows FROM {rows}" for name, kind, rows in
              [(name, "table", name) for name in TABLES] + [(name, "view", name) for name in VIEWS]
              + [(name, "function", f"{ids} ids, LATERAL {name}(ids.id)") for name, (ids, *_) in FUNCTIONS.items()]]
    return reduce(DataFrame.unionAll, map(spark.sql, counts))


def publish_sql_catalog(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the clean tables of `raw_dir`, and count what a later session finds under each name."""
    publish_catalog(spark, Tables.from_raw(spark, raw_dir))
    return count_published(spark.newSession())
