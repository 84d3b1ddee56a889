"""Reports, views, summaries and checks as runnable queries over a raw-export folder.

Each function takes a SparkSession and the folder holding the raw exports,
cleans what it needs lazily (nothing is written) and returns the result
DataFrame. Against a published warehouse use `Tables.from_warehouse` with the
operators in `cardledger.operators` directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardledger.operators import reports
from cardledger.plans.tables import Tables
from cardledger.sources import label_entries, read_raw


def _t(spark, raw_dir) -> Tables:
    return Tables.from_raw(spark, raw_dir)


# views
def user_cards(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _t(spark, raw_dir)
    return reports.user_cards(t.users, t.cards)


def fraud_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _t(spark, raw_dir)
    return reports.fraud_transactions(t.fraud_labels, t.transactions, t.users)


def big_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _t(spark, raw_dir)
    return reports.big_transactions(t.transactions, t.users, t.merchants)


def missing_merchant_codes(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _t(spark, raw_dir)
    return reports.missing_merchant_codes(t.transactions, t.merchants)


def unknown_mcc_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _t(spark, raw_dir)
    return reports.unknown_mcc_transactions(t.transactions, t.merchants)


def wealthy_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.wealthy_customers(_t(spark, raw_dir).users)


def top_wealthy_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_wealthy_customers(_t(spark, raw_dir).users, 10)


# volume and customer reports
def monthly_volume(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.monthly_volume(_t(spark, raw_dir).transactions)


def month_of_year_volume(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.month_of_year_volume(_t(spark, raw_dir).transactions)


def user_monthly_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.user_monthly_summary(_t(spark, raw_dir).transactions)


def user_profile_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _t(spark, raw_dir)
    return reports.user_profile_summary(t.users, t.transactions)


def card_usage_stats(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _t(spark, raw_dir)
    return reports.card_usage_stats(t.cards, t.transactions)


def card_spend_vs_limit(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _t(spark, raw_dir)
    return reports.card_spend_vs_limit(t.transactions, t.cards)


def card_balance(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _t(spark, raw_dir)
    return reports.card_balance(t.transactions, t.cards, client_id=1007, card_id=4999)


def card_exposure(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _t(spark, raw_dir)
    return reports.card_exposure(t.transactions, t.cards)


def card_utilization(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _t(spark, raw_dir)
    return reports.card_utilization(t.transactions, t.cards)


def over_limit_cards(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _t(spark, raw_dir)
    return reports.over_limit_cards(t.transactions, t.cards)


def client_yearly_spending(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.client_yearly_spending(_t(spark, raw_dir).transactions)


def customer_spending_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _t(spark, raw_dir)
    return reports.customer_spending_profile(t.users, t.cards, t.transactions)


def active_cards_monthly_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.active_cards_monthly_approx(_t(spark, raw_dir).transactions)


# fraud reports
def fraud_ratio(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.fraud_ratio(_t(spark, raw_dir).fraud_labels)


def fraud_by_location(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _t(spark, raw_dir)
    return reports.fraud_by_location(t.transactions, t.fraud_labels)


def fraud_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _t(spark, raw_dir)
    return reports.fraud_by_month(t.transactions, t.fraud_labels)


def fraud_by_use_chip(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _t(spark, raw_dir)
    return reports.fraud_by_use_chip(t.transactions, t.fraud_labels)


def fraud_rate_by_mcc(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _t(spark, raw_dir)
    return reports.fraud_rate_by_mcc(t.transactions, t.fraud_labels, t.merchants)


# further signals
def expired_card_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _t(spark, raw_dir)
    return reports.expired_card_transactions(t.transactions, t.cards)


def dark_web_card_fraud(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _t(spark, raw_dir)
    return reports.dark_web_card_fraud(t.transactions, t.fraud_labels, t.cards)


def refund_volume_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.refund_volume_by_month(_t(spark, raw_dir).transactions)


def merchant_fraud_hotspots(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _t(spark, raw_dir)
    return reports.merchant_fraud_hotspots(t.transactions, t.fraud_labels)


def card_velocity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Charges made while their card had at least three charges within the trailing hour."""
    from pyspark.sql import functions as F

    loaded = _t(spark, raw_dir).transactions_classified.where(F.col("reason").isNull())
    return reports.card_velocity(loaded, 3600, 3)


def merchant_profiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _t(spark, raw_dir)
    return reports.merchant_profiles(t.transactions, t.merchants)
