"""Declared schemas of the raw exports and of the published tables.

Money is stored as DECIMAL(18,2) so that sums are exact and independent of
partitioning; sums are DECIMAL(28,2).
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)

# First year with its own partition, and the year from which every row shares
# the open partition.
FIRST_PARTITION_YEAR = 2010
OPEN_PARTITION_YEAR = 2020


def _schema(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


RAW_USERS = _schema(
    ("id", LongType()), ("current_age", IntegerType()), ("retirement_age", IntegerType()),
    ("birth_year", IntegerType()), ("birth_month", IntegerType()), ("gender", StringType()),
    ("address", StringType()), ("latitude", DoubleType()), ("longitude", DoubleType()),
    ("per_capita_income", StringType()), ("yearly_income", StringType()),
    ("total_debt", StringType()), ("credit_score", IntegerType()),
    ("num_credit_cards", IntegerType()),
)

RAW_CARDS = _schema(
    ("id", LongType()), ("user_id", LongType()), ("card_brand", StringType()),
    ("card_type", StringType()), ("card_number", LongType()), ("expires", StringType()),
    ("cvv", IntegerType()), ("has_chip", StringType()), ("num_cards_issued", IntegerType()),
    ("credit_limit", StringType()), ("acct_open_date", StringType()),
    ("year_pin_last_changed", IntegerType()), ("card_on_dark_web", StringType()),
)

RAW_TRANSACTIONS = _schema(
    ("id", LongType()), ("date", StringType()), ("client_id", LongType()),
    ("card_id", LongType()), ("amount", StringType()), ("use_chip", StringType()),
    ("merchant_id", LongType()), ("merchant_city", StringType()),
    ("merchant_state", StringType()), ("zip", StringType()), ("mcc", IntegerType()),
    ("errors", StringType()),
)

RAW_LABEL_BATCHES = _schema(
    ("batch_id", LongType()), ("received_at", TimestampNTZType()), ("payload", StringType()),
)

RAW_CODE_FILES = _schema(
    ("file_id", LongType()), ("published_at", TimestampNTZType()), ("payload", StringType()),
)

CHARGE_REQUESTS = _schema(
    ("request_id", LongType()), ("received_at", TimestampNTZType()),
    ("transaction_date", DateType()), ("client_id", LongType()), ("card_id", LongType()),
    ("amount", MONEY), ("use_chip", StringType()), ("merchant_id", LongType()),
    ("merchant_city", StringType()), ("merchant_state", StringType()), ("zip", StringType()),
    ("mcc", IntegerType()),
)

RAW_SCHEMAS = {
    "card_users": RAW_USERS,
    "card_accounts": RAW_CARDS,
    "card_txns": RAW_TRANSACTIONS,
    "label_batches": RAW_LABEL_BATCHES,
    "mcc_code_files": RAW_CODE_FILES,
    "charge_requests": CHARGE_REQUESTS,
}

USERS = _schema(
    ("id", LongType()), ("current_age", IntegerType()), ("retirement_age", IntegerType()),
    ("birth_year", IntegerType()), ("birth_month", IntegerType()), ("gender", StringType()),
    ("address", StringType()), ("latitude", DoubleType()), ("longitude", DoubleType()),
    ("per_capita_income", IntegerType()), ("yearly_income", IntegerType()),
    ("total_debt", IntegerType()), ("credit_score", IntegerType()),
    ("num_credit_cards", IntegerType()),
)

CARDS = _schema(
    ("id", LongType()), ("user_id", LongType()), ("card_brand", StringType()),
    ("card_type", StringType()), ("card_number", LongType()), ("expires", DateType()),
    ("cvv", IntegerType()), ("has_chip", StringType()), ("num_cards_issued", IntegerType()),
    ("credit_limit", IntegerType()), ("acct_open_date", DateType()),
    ("year_pin_last_changed", IntegerType()), ("card_on_dark_web", StringType()),
)

TRANSACTIONS = _schema(
    ("transaction_id", LongType()), ("transaction_date", DateType()),
    ("client_id", LongType()), ("card_id", LongType()), ("amount", MONEY),
    ("use_chip", StringType()), ("merchant_id", LongType()), ("merchant_city", StringType()),
    ("merchant_state", StringType()), ("zip", StringType()), ("mcc", IntegerType()),
    ("partition_year", IntegerType()),
)

FRAUD_LABELS = _schema(("transaction_id", LongType()), ("fraud_label", StringType()))

MERCHANTS = _schema(("merchant_id", LongType()), ("description", StringType()))

FRAUD_ALERTS = _schema(
    ("alert_id", LongType()), ("transaction_id", LongType()),
    ("alert_time", TimestampNTZType()), ("alert_message", StringType()),
)

CREDIT_DECISIONS = _schema(
    ("request_id", LongType()), ("card_id", LongType()), ("amount", MONEY),
    ("spent_before", MONEY_SUM), ("credit_limit", IntegerType()), ("accepted", BooleanType()),
)

TABLE_SCHEMAS = {
    "users": USERS,
    "cards": CARDS,
    "transactions": TRANSACTIONS,
    "fraud_labels": FRAUD_LABELS,
    "merchants": MERCHANTS,
}

PRIMARY_KEYS = {
    "users": ["id"],
    "cards": ["id"],
    "transactions": ["partition_year", "transaction_id"],
    "fraud_labels": ["transaction_id"],
    "merchants": ["merchant_id"],
}

# Declared varchar lengths: (table, column) -> maximum characters.
LENGTH_LIMITS = {
    ("users", "gender"): 200,
    ("users", "address"): 200,
    ("cards", "card_brand"): 200,
    ("cards", "card_type"): 200,
    ("cards", "has_chip"): 200,
    ("cards", "card_on_dark_web"): 50,
    ("transactions", "use_chip"): 200,
    ("transactions", "merchant_city"): 200,
    ("transactions", "merchant_state"): 50,
    ("transactions", "zip"): 200,
    ("fraud_labels", "fraud_label"): 50,
}
