"""Reports, views and per-user or per-card summaries over the clean tables.

Conventions:
- sums of DECIMAL(18,2) amounts are exact DECIMAL(28,2); ratios are DOUBLE;
- transactions are aggregated before they meet a dimension table, so a hot
  card or client is folded by map-side partial aggregation, not dragged
  through a join;
- NULL ordering is always stated, because Spark and other engines differ.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions import padded_month_name, strip
from cardledger.schemas import MONEY_SUM, OPEN_PARTITION_YEAR

FRAUD = "Yes"
NOT_FRAUD = "No"


def _spent(col="amount"):
    return F.sum(col).cast(MONEY_SUM)


# --- lookups ----------------------------------------------------------------------

def card_transactions(tx: DataFrame, card_id: int = 4999) -> DataFrame:
    """Every stored transaction of one card (a pushed-down equality filter)."""
    return tx.where(F.col("card_id") == F.lit(card_id).cast("bigint"))


def transactions_between(tx: DataFrame, start="2014-01-01", end="2014-07-20") -> DataFrame:
    """Transactions with start <= transaction_date <= end, both included.

    The same bounds are also applied to `partition_year`, capped at the open
    partition, so only the year folders the range touches are listed and read.
    """
    start_d = _as_date(start)
    end_d = _as_date(end)
    lo = min(start_d.year, OPEN_PARTITION_YEAR)
    hi = min(end_d.year, OPEN_PARTITION_YEAR)
    return tx.where(
        F.col("partition_year").between(F.lit(lo), F.lit(hi))
        & F.col("transaction_date").between(F.lit(start_d), F.lit(end_d))
    )


def _as_date(v) -> _dt.date:
    if isinstance(v, _dt.datetime):
        return v.date()
    if isinstance(v, _dt.date):
        return v
    return _dt.date.fromisoformat(str(v))


def partition_name(year_col) -> F.Column:
    """Name of the yearly partition holding a row: transactions_2015 or transactions_future."""
    y = F.col(year_col) if isinstance(year_col, str) else year_col
    return F.when(y >= OPEN_PARTITION_YEAR, F.lit("transactions_future")).otherwise(
        F.concat(F.lit("transactions_"), F.lpad(y.cast("string"), 4, "0"))
    )


def locate_partition(tx: DataFrame, transaction_id: int = 7000123) -> DataFrame:
    """Which yearly partition holds each stored row of one transaction id."""
    rows = tx.where(F.col("transaction_id") == F.lit(transaction_id).cast("bigint"))
    cols = [c for c in rows.columns if c != "partition_year"]
    return rows.select(partition_name("partition_year").alias("partition_name"), *cols)


# --- views ------------------------------------------------------------------------

def user_cards(users: DataFrame, cards: DataFrame) -> DataFrame:
    """Every card whose owner exists, with the owner's gender and address."""
    u = users.select("id", "gender", "address")
    c = cards.select("user_id", "card_number", "card_type")
    return u.join(c, u.id == c.user_id, "inner").select("id", "gender", "address", "card_number", "card_type")


def fraud_transactions(labels: DataFrame, tx: DataFrame, users: DataFrame) -> DataFrame:
    """Transactions labelled exactly 'Yes', with the customer's id and address."""
    yes = labels.where(F.col("fraud_label") == FRAUD).select("transaction_id")
    t = tx.select("transaction_id", "transaction_date", "amount", "card_id", "client_id")
    u = users.select("id", "address")
    return (
        yes.join(t, "transaction_id", "inner")
        .join(u, F.col("client_id") == u.id, "inner")
        .select("transaction_id", "transaction_date", "amount", "card_id", "id", "address")
    )


def big_transactions(
    tx: DataFrame,
    users: DataFrame,
    merchants: DataFrame,
    threshold=10000,
    merchant_key: str = "merchant_id",
) -> DataFrame:
    """Transactions above `threshold`, largest first, with user id and merchant description.

    Kept even without a user or merchant. `merchant_key` chooses which
    transaction column matches the code list: `merchant_id` (the historical
    behaviour) or `mcc` (the category code).
    """
    big = tx.where(F.col("amount") > F.lit(threshold)).select(
        "transaction_id", "transaction_date", "amount", "merchant_city", "merchant_state", "zip",
        "client_id", F.col(merchant_key).cast("bigint").alias("_merchant_key"),
    )
    u = users.select(F.col("id"))
    m = merchants.select(F.col("merchant_id"), "description")
    return (
        big.join(u, big.client_id == u.id, "left")
        .join(m, F.col("_merchant_key") == m.merchant_id, "left")
        .select("id", "transaction_id", "transaction_date", "amount", "merchant_city",
                "merchant_state", "zip", "description")
        .orderBy(F.col("amount").desc(), F.col("transaction_id").asc(), F.col("transaction_date").asc())
    )


def missing_merchant_codes(tx: DataFrame, merchants: DataFrame) -> DataFrame:
    """Transactions whose merchant_id is no known code; NULL merchant ids are kept."""
    m = merchants.select(F.col("merchant_id").alias("_code"))
    t = tx.select("transaction_id", "merchant_id")
    return t.join(m, t.merchant_id == m._code, "left_anti")


def unknown_mcc_transactions(tx: DataFrame, merchants: DataFrame) -> DataFrame:
    """Transactions whose category code is missing from the code list; NULL codes are kept."""
    m = merchants.select(F.col("merchant_id").alias("_code"))
    t = tx.select("transaction_id", "transaction_date", "mcc")
    return t.join(m, t.mcc.cast("bigint") == m._code, "left_anti")


def wealthy_customers(users: DataFrame) -> DataFrame:
    """All users by yearly income, highest first, NULL incomes first, then id."""
    return users.select("id", "gender", "address", "per_capita_income", "yearly_income").orderBy(
        F.col("yearly_income").desc_nulls_first(), F.col("id").asc()
    )


def top_wealthy_customers(users: DataFrame, k: int = 10) -> DataFrame:
    """The first k rows of `wealthy_customers` (planned as a top-k, no full sort)."""
    return wealthy_customers(users).limit(k)


# --- volume reports ---------------------------------------------------------------

def monthly_volume(tx: DataFrame) -> DataFrame:
    """Net amount per calendar month, oldest first; empty months are absent."""
    return (
        tx.groupBy(F.trunc("transaction_date", "month").alias("month"))
        .agg(_spent().alias("total_amount"))
        .orderBy("month")
    )


def month_of_year_volume(tx: DataFrame) -> DataFrame:
    """Net amount per month number, all years pooled, in month order."""
    return (
        tx.groupBy(F.month("transaction_date").cast("int").alias("month_number"))
        .agg(_spent().alias("total_amount"))
        .select(
            "month_number",
            padded_month_name(F.make_date(F.lit(2000), F.col("month_number"), F.lit(1))).alias("monthname"),
            "total_amount",
        )
        .orderBy("month_number")
    )


def user_monthly_summary(tx: DataFrame, user_id: int | None = None) -> DataFrame:
    """Each client's spend per calendar month, oldest first; one client when given."""
    t = tx.where(F.col("client_id").isNotNull())
    if user_id is not None:
        t = t.where(F.col("client_id") == F.lit(user_id).cast("bigint"))
    return (
        t.groupBy("client_id", F.trunc("transaction_date", "month").alias("month"))
        .agg(_spent().alias("total_spent"))
        .orderBy("client_id", "month")
    )


def _client_totals(tx: DataFrame) -> DataFrame:
    return (
        tx.where(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(F.count(F.lit(1)).alias("total_transactions"), _spent().alias("total_amount"),
             F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date"))
    )


def _card_totals(tx: DataFrame) -> DataFrame:
    return (
        tx.where(F.col("card_id").isNotNull())
        .groupBy("card_id")
        .agg(F.count(F.lit(1)).alias("total_transactions"), _spent().alias("total_spent"))
    )


def user_profile_summary(users: DataFrame, tx: DataFrame, user_id: int | None = None) -> DataFrame:
    """Users with at least one transaction: details, transaction count and total."""
    u = users.select("id", "gender", "address")
    if user_id is not None:
        u = u.where(F.col("id") == F.lit(user_id).cast("bigint"))
        tx = tx.where(F.col("client_id") == F.lit(user_id).cast("bigint"))
    totals = _client_totals(tx)
    return u.join(totals, u.id == totals.client_id, "inner").select(
        "id", "gender", "address", "total_transactions", "total_amount"
    )


def card_usage_stats(cards: DataFrame, tx: DataFrame, card_id: int | None = None) -> DataFrame:
    """Cards with at least one transaction: type, expiry, limit, count and total."""
    c = cards.select(F.col("id").alias("card_id"), "card_type", "expires", "credit_limit")
    if card_id is not None:
        c = c.where(F.col("card_id") == F.lit(card_id).cast("bigint"))
        tx = tx.where(F.col("card_id") == F.lit(card_id).cast("bigint"))
    return c.join(_card_totals(tx), "card_id", "inner").select(
        "card_id", "card_type", "expires", "credit_limit", "total_transactions", "total_spent"
    )


def card_spend_vs_limit(tx: DataFrame, cards: DataFrame) -> DataFrame:
    """Spend beside the limit per (client, card), lowest spend first, NULLs last."""
    return _spend_vs_limit(tx, cards).orderBy(
        F.col("total_spent").asc_nulls_last(), F.col("client_id").asc_nulls_last(), F.col("card_id").asc()
    )


def _spend_vs_limit(tx: DataFrame, cards: DataFrame) -> DataFrame:
    sums = (
        tx.where(F.col("card_id").isNotNull())
        .groupBy("client_id", "card_id")
        .agg(_spent().alias("total_spent"))
    )
    c = cards.select(F.col("id").alias("card_id"), "credit_limit")
    return sums.join(c, "card_id", "inner").select("client_id", "card_id", "total_spent", "credit_limit")


def card_balance(tx: DataFrame, cards: DataFrame, client_id: int = 1007, card_id: int = 4999) -> DataFrame:
    """`card_spend_vs_limit` for one client and card; filters reach the scan."""
    t = tx.where(
        (F.col("client_id") == F.lit(client_id).cast("bigint"))
        & (F.col("card_id") == F.lit(card_id).cast("bigint"))
    )
    c = cards.where(F.col("id") == F.lit(card_id).cast("bigint"))
    return _spend_vs_limit(t, c)


def card_exposure(tx: DataFrame, cards: DataFrame) -> DataFrame:
    """Lifetime spend (0 if none) and limit of every clean card: the credit rule's inputs."""
    sums = tx.where(F.col("card_id").isNotNull()).groupBy("card_id").agg(_spent().alias("spent"))
    c = cards.select(F.col("id").alias("card_id"), "credit_limit")
    return c.join(sums, "card_id", "left").select(
        "card_id",
        F.coalesce(F.col("spent"), F.lit(0)).cast(MONEY_SUM).alias("total_spent"),
        "credit_limit",
    )


def card_utilization(tx: DataFrame, cards: DataFrame) -> DataFrame:
    """Share of each card's limit used by lifetime spend; NULL for a NULL or zero limit."""
    exp = card_exposure(tx, cards)
    c = cards.select(F.col("id").alias("card_id"), "user_id", "card_type")
    limit = F.col("credit_limit")
    return exp.join(c, "card_id", "inner").select(
        "card_id", "user_id", "card_type", "credit_limit", "total_spent",
        F.when(limit.isNotNull() & (limit != 0),
               F.col("total_spent").cast("double") / limit.cast("double")).alias("utilization"),
    )


def over_limit_cards(tx: DataFrame, cards: DataFrame) -> DataFrame:
    """Cards whose lifetime spend already exceeds their limit, largest excess first."""
    exp = card_exposure(tx, cards).where(
        F.col("credit_limit").isNotNull() & (F.col("total_spent") > F.col("credit_limit"))
    )
    c = cards.select(F.col("id").alias("card_id"), "user_id")
    return (
        exp.join(c, "card_id", "inner")
        .select("card_id", "user_id", "total_spent", "credit_limit",
                (F.col("total_spent") - F.col("credit_limit")).cast(MONEY_SUM).alias("excess"))
        .orderBy(F.col("excess").desc(), F.col("card_id").asc())
    )


def merchant_profiles(tx: DataFrame, merchants: DataFrame) -> DataFrame:
    """Place, category and activity of every merchant. Place and category are those of its latest transaction.

    Transactions are summed up by merchant and card first, which also counts the cards.
    """
    place = ["merchant_city", "merchant_state", "zip", "mcc"]
    by_card = tx.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id", "card_id").agg(
        F.count(F.lit(1)).alias("n"), _spent().alias("spent"), F.min("transaction_date").alias("first_date"),
        F.max(F.struct("transaction_date", "transaction_id", *place)).alias("latest"))
    profiles = by_card.groupBy("merchant_id").agg(
        F.sum("n").alias("n_transactions"), F.count("card_id").alias("n_cards"), _spent("spent").alias("total_amount"),
        F.min("first_date").alias("first_date"), F.max("latest").alias("latest"))
    codes = merchants.select(F.col("merchant_id").alias("_code"), "description")
    return profiles.join(codes, F.col("latest.mcc").cast("bigint") == F.col("_code"), "left").select(
        "merchant_id", *[f"latest.{c}" for c in place], "description", "n_transactions", "n_cards", "total_amount",
        "first_date", F.col("latest.transaction_date").alias("last_date"))


def client_yearly_spending(tx: DataFrame) -> DataFrame:
    """Row count, sum and mean per client and year; a NULL client is its own group.

    The mean is the exact decimal sum as a double divided by the number of
    non-NULL amounts, so it does not depend on partitioning.
    """
    return tx.groupBy("client_id", F.year("transaction_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("total_transaction"),
        _spent().alias("amount"),
        (F.sum("amount").cast("double") / F.nullif(F.count("amount"), F.lit(0)).cast("double"))
        .alias("average_transaction"),
    )


def customer_spending_profile(users: DataFrame, cards: DataFrame, tx: DataFrame) -> DataFrame:
    """Every user with income, cards held, transaction count, spend and first and last dates."""
    n_cards = cards.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_cards")
    )
    totals = _client_totals(tx)
    u = users.select("id", "yearly_income")
    return (
        u.join(n_cards, u.id == n_cards.user_id, "left")
        .join(totals, u.id == totals.client_id, "left")
        .select(
            "id", "yearly_income",
            F.coalesce("n_cards", F.lit(0)).cast("bigint").alias("n_cards"),
            F.coalesce("total_transactions", F.lit(0)).cast("bigint").alias("total_transactions"),
            F.col("total_amount").alias("total_spent"),
            "first_date", "last_date",
        )
    )


def active_cards_monthly_approx(tx: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct cards per month with HyperLogLog++ (about 1% standard error).

    Sketches merge map-side, so no card id is shuffled.
    """
    return (
        tx.where(F.col("card_id").isNotNull())
        .groupBy(F.trunc("transaction_date", "month").alias("month"))
        .agg(F.approx_count_distinct("card_id", relative_sd).cast("bigint").alias("active_cards"))
        .orderBy("month")
    )


# --- fraud reports ----------------------------------------------------------------

def fraud_ratio(labels: DataFrame) -> DataFrame:
    """One row: labels exactly 'Yes', exactly 'No', and 100 * Yes / No (NULL without any No)."""
    lab = F.col("fraud_label")
    return labels.agg(
        F.count_if(lab == FRAUD).alias("fraudulent"),
        F.count_if(lab == NOT_FRAUD).alias("non_fraudulent"),
    ).select(
        "fraudulent", "non_fraudulent",
        (F.lit(100.0) * F.col("fraudulent").cast("double")
         / F.nullif(F.col("non_fraudulent"), F.lit(0)).cast("double")).alias("percentage"),
    )


def _labelled(tx: DataFrame, labels: DataFrame, values, tx_cols) -> DataFrame:
    lab = labels.where(F.col("fraud_label").isin(list(values))).select("transaction_id", "fraud_label")
    return tx.select("transaction_id", *tx_cols).join(lab, "transaction_id", "inner")


def fraud_by_location(tx: DataFrame, labels: DataFrame) -> DataFrame:
    """Fraudulent transactions per merchant city and state, most first."""
    return (
        _labelled(tx, labels, [FRAUD], ["merchant_city", "merchant_state"])
        .groupBy("merchant_city", "merchant_state")
        .agg(F.count(F.lit(1)).alias("fraudulent_transactions"))
        .orderBy(F.col("fraudulent_transactions").desc(), F.col("merchant_city").asc_nulls_last(),
                 F.col("merchant_state").asc_nulls_last())
    )


def fraud_by_month(tx: DataFrame, labels: DataFrame) -> DataFrame:
    """Fraudulent and non-fraudulent labelled transactions per calendar month."""
    return (
        _labelled(tx, labels, [FRAUD, NOT_FRAUD], ["transaction_date"])
        .groupBy(F.trunc("transaction_date", "month").alias("month"))
        .agg(F.count_if(F.col("fraud_label") == FRAUD).alias("fraudulent"),
             F.count_if(F.col("fraud_label") == NOT_FRAUD).alias("non_fraudulent"))
        .orderBy("month")
    )


def _fraud_share(joined: DataFrame, key: str) -> DataFrame:
    return joined.groupBy(key).agg(
        F.count(F.lit(1)).alias("labelled"),
        F.count_if(F.col("fraud_label") == FRAUD).alias("fraudulent"),
    ).withColumn("fraud_rate", F.col("fraudulent").cast("double") / F.col("labelled").cast("double"))


def fraud_by_use_chip(tx: DataFrame, labels: DataFrame) -> DataFrame:
    """Fraud share of labelled transactions by swipe, chip or online use."""
    return _fraud_share(_labelled(tx, labels, [FRAUD, NOT_FRAUD], ["use_chip"]), "use_chip")


def fraud_rate_by_mcc(tx: DataFrame, labels: DataFrame, merchants: DataFrame) -> DataFrame:
    """Fraud share of labelled transactions per category code, with its description."""
    share = _fraud_share(_labelled(tx, labels, [FRAUD, NOT_FRAUD], ["mcc"]), "mcc")
    m = merchants.select("merchant_id", "description")
    return share.join(m, share.mcc.cast("bigint") == m.merchant_id, "left").select(
        "mcc", "description", "labelled", "fraudulent", "fraud_rate"
    )


# --- further fraud and spending signals ------------------------------------------

def expired_card_transactions(tx: DataFrame, cards: DataFrame) -> DataFrame:
    """Transactions dated after the last day of their card's expiry month.

    A card is valid through the end of the month it expires in; later charges
    point at stale card data or misuse. Cards without an expiry never match.
    """
    c = cards.where(F.col("expires").isNotNull()).select(F.col("id").alias("card_id"), "expires")
    t = tx.where(F.col("card_id").isNotNull()).select(
        "transaction_id", "transaction_date", "card_id", "amount")
    return t.join(c, "card_id", "inner").where(
        F.col("transaction_date") > F.last_day("expires")
    ).select("transaction_id", "transaction_date", "card_id", "expires", "amount")


def dark_web_card_fraud(tx: DataFrame, labels: DataFrame, cards: DataFrame) -> DataFrame:
    """Fraud share of labelled transactions by the card's dark-web flag and card type.

    Labelled transactions are first counted per card, so the join with cards
    moves one row per card rather than one per transaction.
    """
    per_card = (
        _labelled(tx.where(F.col("card_id").isNotNull()), labels, [FRAUD, NOT_FRAUD], ["card_id"])
        .groupBy("card_id")
        .agg(F.count(F.lit(1)).alias("labelled"), F.count_if(F.col("fraud_label") == FRAUD).alias("fraudulent"))
    )
    c = cards.select(F.col("id").alias("card_id"), "card_on_dark_web", "card_type")
    return (
        per_card.join(c, "card_id", "inner")
        .groupBy("card_on_dark_web", "card_type")
        .agg(F.sum("labelled").cast("bigint").alias("labelled"),
             F.sum("fraudulent").cast("bigint").alias("fraudulent"))
        .withColumn("fraud_rate", F.col("fraudulent").cast("double") / F.col("labelled").cast("double"))
    )


def refund_volume_by_month(tx: DataFrame) -> DataFrame:
    """Refunds (negative amounts) per calendar month: count, total and share of all volume.

    refund_share = refunded amount / absolute total of all amounts that month,
    NULL when the month has no non-NULL amount. Months without a refund show 0.
    """
    amount = F.col("amount")
    return (
        tx.groupBy(F.trunc("transaction_date", "month").alias("month"))
        .agg(
            F.count_if(amount < 0).alias("refunds"),
            F.coalesce(F.sum(F.when(amount < 0, -amount)), F.lit(0)).cast(MONEY_SUM).alias("refunded"),
            F.sum(F.abs(amount)).cast(MONEY_SUM).alias("gross"),
        )
        .select(
            "month", "refunds", "refunded",
            (F.col("refunded").cast("double") / F.nullif(F.col("gross"), F.lit(0)).cast("double"))
            .alias("refund_share"),
        )
        .orderBy("month")
    )


def merchant_fraud_hotspots(tx: DataFrame, labels: DataFrame, min_labelled: int = 20,
                            min_lift: float = 3.0) -> DataFrame:
    """Merchants whose fraud share stands out against their category.

    Over labelled transactions ('Yes' or 'No'): for each (merchant_id, mcc)
    with at least `min_labelled` labelled transactions and one fraud, lift is
    its fraud share divided by the share of its category code. Rows with lift
    at least `min_lift` are returned, highest lift first. Both shares come from
    partial aggregates, so a merchant holding many rows never skews a join.
    """
    joined = _labelled(tx, labels, [FRAUD, NOT_FRAUD], ["merchant_id", "mcc"])
    is_fraud = F.col("fraud_label") == FRAUD
    per_merchant = joined.groupBy("merchant_id", "mcc").agg(
        F.count(F.lit(1)).alias("labelled"), F.count_if(is_fraud).alias("fraudulent"))
    per_category = per_merchant.groupBy(F.col("mcc").alias("_category")).agg(
        (F.sum("fraudulent").cast("double") / F.sum("labelled").cast("double")).alias("category_fraud_rate"))
    rate = F.col("fraudulent").cast("double") / F.col("labelled").cast("double")
    return (
        per_merchant.where((F.col("labelled") >= min_labelled) & (F.col("fraudulent") > 0))
        .join(per_category, F.col("mcc").eqNullSafe(F.col("_category")), "inner")
        .select("merchant_id", "mcc", "labelled", "fraudulent", rate.alias("fraud_rate"),
                "category_fraud_rate", (rate / F.col("category_fraud_rate")).alias("lift"))
        .where(F.col("lift") >= min_lift)
        .orderBy(F.col("lift").desc(), F.col("merchant_id").asc())
    )


def credit_decisions_summary(decisions: DataFrame, requests: DataFrame, cards: DataFrame) -> DataFrame:
    """Accepted and declined charges per transaction date and card type.

    `decisions` are credit decisions (request_id, accepted, amount); dates come
    from the first arrival of each request; requests without a known card
    fall under card type 'unknown'.
    """
    from cardledger.operators.credit import first_arrivals

    dates = first_arrivals(requests).select("request_id", "transaction_date", "card_id")
    c = cards.select(F.col("id").alias("card_id"), "card_type")
    return (
        decisions.select("request_id", "accepted", "amount")
        .join(dates, "request_id", "inner")
        .join(c, "card_id", "left")
        .groupBy("transaction_date", F.coalesce("card_type", F.lit("unknown")).alias("card_type"))
        .agg(F.count_if(F.col("accepted")).alias("accepted"),
             F.count_if(~F.col("accepted")).alias("declined"),
             F.coalesce(F.sum(F.when(~F.col("accepted"), F.col("amount"))), F.lit(0)).cast(MONEY_SUM)
             .alias("declined_amount"))
        .orderBy(F.col("transaction_date").asc_nulls_last(), F.col("card_type").asc_nulls_last())
    )


#: What a row stands for in a slice of `card_velocity`: a charge, the start of its window, or a charge of the earlier slice.
OWN, PROBE, PREVIOUS = 0, 1, 2


def card_velocity(loaded_rows: DataFrame, window_seconds: int = 3600, min_charges: int = 3,
                  sub_buckets: int = 4) -> DataFrame:
    """Charges whose card made at least `min_charges` charges in the trailing window.

    `loaded_rows` are loaded raw transactions (with the `yyyy-MM-dd HH:mm:ss`
    text in `date`). For a charge at time t the count covers charges of the
    same card in (t - window, t], the charge itself and same-second charges
    included.

    Time is cut into slices of window / `sub_buckets` seconds. The window of a
    charge in slice b spans slices b - m .. b (m = `sub_buckets`): its count is
    the slice's charges up to t, plus the full totals of slices b - m + 1 ..
    b - 1 (a small per-card window over pre-aggregated slice totals), plus the
    charges of slice b - m after t - window. The first and last parts come
    from one ordered window over (card, slice) holding the slice's charges,
    their probe points at t - window, and slice b - m's charges re-keyed to b.
    So no partition holds more than two slices of one card, no pairs are
    formed, and everything charge-level is shuffled once.
    """
    w = int(window_seconds)
    m = int(sub_buckets)
    if m < 1 or w % m:
        raise ValueError("window_seconds must be a positive multiple of sub_buckets")
    size = w // m
    text = strip("date")
    secs = (
        F.datediff(F.to_date(F.substring(text, 1, 10)), F.lit("1970-01-01").cast("date")).cast("bigint") * 86400
        + F.substring(text, 12, 2).cast("bigint") * 3600
        + F.substring(text, 15, 2).cast("bigint") * 60
        + F.substring(text, 18, 2).cast("bigint")
    )
    charges = loaded_rows.where(F.col("card_id").isNotNull()).select(
        F.col("id").alias("transaction_id"), "card_id", "partition_year", secs.alias("t"),
    ).withColumn("bucket", F.floor(F.col("t") / F.lit(size)).cast("bigint"))

    def entry(bucket, role, number, year):
        return F.struct(bucket.alias("bucket"), F.lit(role).alias("role"), number.alias("transaction_id"), year.alias("partition_year"))

    own = entry(F.col("bucket"), OWN, F.col("transaction_id"), F.col("partition_year"))
    previous = entry(F.col("bucket") + m, PREVIOUS, F.lit(None).cast("bigint"), F.lit(None).cast("int"))
    placed = charges.select("card_id", "t", F.explode(F.array(own, previous)).alias("e")).select("card_id", "t", "e.*")
    # Probe points are made after the charges have moved to their slices.
    probes = F.when(F.col("role") == OWN, F.array(F.lit(OWN), F.lit(PROBE))).otherwise(F.array("role"))
    rows = placed.repartition("card_id", "bucket").withColumn("role", F.explode(probes)).withColumn(
        "k", F.when(F.col("role") == PROBE, F.col("t") - w).otherwise(F.col("t")))
    upto = Window.partitionBy("card_id", "bucket").orderBy("k").rangeBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("card_id", "bucket")
    is_prev = (F.col("role") == PREVIOUS).cast("int")
    is_own = (F.col("role") == OWN).cast("int")
    marked = rows.select(
        "*",
        F.sum(is_own).over(upto).alias("own_upto"),
        F.sum(is_prev).over(upto).alias("prev_upto"),
        F.sum(is_prev).over(whole).alias("prev_total"),
    ).where(F.col("role") != PREVIOUS)
    counts = marked.groupBy("card_id", "bucket", "transaction_id", "partition_year").agg(
        F.max("t").alias("t"),
        F.max(F.when(F.col("role") == OWN, F.col("own_upto"))).alias("in_bucket"),
        F.max(F.when(F.col("role") == PROBE, F.col("prev_total") - F.col("prev_upto"))).alias("in_previous"),
    )
    if m > 1:
        totals = charges.groupBy("card_id", "bucket").agg(F.count(F.lit(1)).alias("n"))
        between = Window.partitionBy("card_id").orderBy("bucket").rangeBetween(-(m - 1), -1)
        middle = totals.select("card_id", "bucket", F.coalesce(F.sum("n").over(between), F.lit(0)).alias("middle"))
        counts = counts.join(middle, ["card_id", "bucket"], "left")
    else:
        counts = counts.withColumn("middle", F.lit(0))
    return counts.select(
        "card_id", "transaction_id", "partition_year",
        F.expr("timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, t)").alias("charged_at"),
        (F.col("in_bucket") + F.col("in_previous") + F.coalesce(F.col("middle"), F.lit(0)))
        .cast("bigint").alias("charges_in_window"),
    ).where(F.col("charges_in_window") >= min_charges)
