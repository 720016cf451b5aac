"""Declared schemas of the stored tables.

Money is ``decimal(12,2)`` per row (signed, negative for money out) and
``decimal(18,2)`` for totals. Timestamps are UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
TOTAL = T.DecimalType(18, 2)
PCT4 = T.DecimalType(18, 4)

STATEMENT_DOCS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

LOAD_LOG = T.StructType([
    T.StructField("load_id", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("file_size_bytes", T.LongType()),
    T.StructField("account_number", T.StringType()),
    T.StructField("bank_format", T.StringType()),
    T.StructField("transactions_parsed", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
])

STAGED_ROWS = T.StructType([
    T.StructField("raw_id", T.LongType()),
    T.StructField("load_id", T.StringType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("booking_date", T.DateType()),
    T.StructField("raw_description", T.StringType()),
    T.StructField("amount_raw", T.StringType()),
    T.StructField("balance_raw", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("balance", MONEY),
    T.StructField("currency", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("reference_number", T.StringType()),
    T.StructField("merchant_raw", T.StringType()),
    T.StructField("city_raw", T.StringType()),
    T.StructField("inserted_at", T.TimestampType()),
])

MART_FACTS = T.StructType([
    T.StructField("raw_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("load_id", T.StringType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("amount", MONEY),
    T.StructField("balance", MONEY),
    T.StructField("currency", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("description_clean", T.StringType()),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("is_expense", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
])

PAST_FORECASTS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("forecast_month", T.DateType()),
    T.StructField("predicted_spend", MONEY),
    T.StructField("prediction_lower", MONEY),
    T.StructField("prediction_upper", MONEY),
    T.StructField("model_version", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

ACCOUNTS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("account_number", T.StringType()),
    T.StructField("holder_kind", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("closed_on", T.DateType()),
])

CATEGORY_RULES = T.StructType([
    T.StructField("category_code", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("rule_no", T.IntegerType()),
    T.StructField("pattern", T.StringType()),
])

CATEGORY_DIM = T.StructType([
    T.StructField("category_id", T.IntegerType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("category_label", T.StringType()),
    T.StructField("category_color", T.StringType()),
    T.StructField("is_expense", T.IntegerType()),
    T.StructField("priority", T.IntegerType()),
])

TABLES = {
    "statement_docs": STATEMENT_DOCS,
    "load_log": LOAD_LOG,
    "staged_rows": STAGED_ROWS,
    "mart_facts": MART_FACTS,
    "past_forecasts": PAST_FORECASTS,
    "accounts": ACCOUNTS,
    "category_rules": CATEGORY_RULES,
    "category_dim": CATEGORY_DIM,
}

# Parsed statement rows, as produced by ingestion and kept in staging.
PARSED_STATEMENT = T.StructType([
    T.StructField("load_id", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("raw_description", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("balance", MONEY),
    T.StructField("currency", T.StringType()),
])
