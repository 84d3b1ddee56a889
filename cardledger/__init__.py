"""cardledger: card-payment analytics on Apache Spark.

Cleans raw exports of users, cards, transactions, fraud labels and merchant
category codes into typed tables, checks their integrity, stores transactions
by year, and offers spending, customer, card and fraud reports plus the
fraud-alert and credit-limit rules in batch and Structured Streaming form.
"""

__version__ = "0.1.0"
