"""Spark schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

LEDGER = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("transaction_date", T.TimestampType()),
        T.StructField("country", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("payee_id", T.LongType()),
        T.StructField("processed", T.BooleanType()),
    ]
)

ALERTS = T.StructType(
    [
        T.StructField("alert_id", T.StringType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("alert_type", T.StringType()),
        T.StructField("alert_date", T.TimestampType()),
        T.StructField("subject_name", T.StringType()),
        T.StructField("account_number", T.StringType()),
    ]
)

CRYPTO_LEDGER = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("from_address", T.StringType()),
        T.StructField("to_address", T.StringType()),
        T.StructField("value_usd", T.DecimalType(18, 8)),
        T.StructField("transaction_fee", T.DecimalType(18, 8)),
        T.StructField("transaction_date", T.TimestampType()),
        T.StructField("blockchain", T.StringType()),
        T.StructField("processed", T.BooleanType()),
    ]
)

CRYPTO_ALERTS = T.StructType(
    [
        T.StructField("alert_id", T.StringType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("alert_type", T.StringType()),
        T.StructField("alert_date", T.TimestampType()),
        T.StructField("risk_score", T.IntegerType()),
    ]
)

WATCHLIST = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("list_source", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)

# The compliance export as a CSV reader types it: the date is still text.
COMPLIANCE_FEED = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("transaction_date", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("payee_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("memo", T.StringType()),
    ]
)

CARD_FEATURES = ("Time",) + tuple(f"V{i}" for i in range(1, 29)) + ("Amount",)

CARDS = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [T.StructField(name, T.DoubleType()) for name in CARD_FEATURES]
    + [T.StructField("Class", T.IntegerType())]
)

SCORING_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Schemas by the table names the jobs use.
TABLES = {
    "transactions": LEDGER,
    "transactions_archive": LEDGER,
    "alerts": ALERTS,
    "crypto_transactions": CRYPTO_LEDGER,
    "crypto_transactions_archive": CRYPTO_LEDGER,
    "crypto_alerts": CRYPTO_ALERTS,
    "watchlist": WATCHLIST,
    "compliance_feed": COMPLIANCE_FEED,
    "cards": CARDS,
    "scoring_requests": SCORING_REQUESTS,
}
