"""Declared schemas of the seven source tables.

Money is ``decimal(15,2)`` in the payment's own currency, flags are ``tinyint``
0/1 and timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql.types import (ByteType, DateType, DecimalType, IntegerType, ShortType,
                               StringType, StructField, StructType, TimestampNTZType)

MONEY = DecimalType(15, 2)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MERCHANTS = _struct(
    ("merchant_id", StringType()), ("merchant_name", StringType()), ("industry", StringType()),
    ("merchant_country", StringType()), ("onboarding_date", DateType()),
    ("merchant_size", StringType()), ("risk_category", StringType()),
    ("platform_type", StringType()), ("reserve_rate", DecimalType(8, 4)),
    ("expected_monthly_volume", MONEY),
)

CUSTOMERS = _struct(
    ("customer_id", StringType()), ("customer_country", StringType()),
    ("account_created_at", DateType()), ("customer_segment", StringType()),
    ("historical_orders", IntegerType()), ("historical_chargebacks", IntegerType()),
    ("email_age_days", IntegerType()), ("usual_device_id", StringType()),
    ("lifetime_value", MONEY),
)

PAYMENTS = _struct(
    ("payment_id", StringType()), ("transaction_timestamp", TimestampNTZType()),
    ("merchant_id", StringType()), ("customer_id", StringType()), ("amount", MONEY),
    ("currency", StringType()), ("processing_fee", MONEY), ("payment_method", StringType()),
    ("card_type", StringType()), ("card_network", StringType()),
    ("issuer_country", StringType()), ("billing_country", StringType()),
    ("ip_country", StringType()), ("device_type", StringType()), ("device_id", StringType()),
    ("is_new_device", ByteType()), ("is_new_customer", ByteType()),
    ("is_cross_border", ByteType()), ("country_mismatch_flag", ByteType()),
    ("velocity_1h", IntegerType()), ("authentication_used", ByteType()),
    ("authentication_result", StringType()), ("risk_score", IntegerType()),
    ("decision", StringType()), ("authorisation_status", StringType()),
    ("decline_reason", StringType()), ("confirmed_fraud", ByteType()),
    ("refund_status", StringType()),
)

DISPUTES = _struct(
    ("dispute_id", StringType()), ("payment_id", StringType()), ("dispute_date", DateType()),
    ("dispute_reason", StringType()), ("disputed_amount", MONEY), ("dispute_fee", MONEY),
    ("dispute_status", StringType()), ("resolution_date", DateType()),
    ("recovered_amount", MONEY), ("net_dispute_loss", MONEY),
)

DISPUTE_UPDATES = _struct(
    ("dispute_id", StringType()), ("dispute_status", StringType()),
    ("resolution_date", DateType()), ("recovered_amount", MONEY),
    ("updated_at", TimestampNTZType()),
)

PAYMENT_FILES = _struct(
    ("file_name", StringType()), ("line_no", IntegerType()), ("line", StringType()),
    ("received_at", TimestampNTZType()),
)

CURRENCY_RATES = _struct(
    ("currency_code", StringType()), ("currency_name", StringType()),
    ("gbp_conversion_rate", DecimalType(10, 6)), ("rate_year", ShortType()),
    ("rate_source", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "merchants": MERCHANTS,
    "customers": CUSTOMERS,
    "payments": PAYMENTS,
    "disputes": DISPUTES,
    "dispute_updates": DISPUTE_UPDATES,
    "payment_files": PAYMENT_FILES,
    "currency_rates": CURRENCY_RATES,
}

# Primary key of each table of the star schema.
KEYS = {
    "merchants": "merchant_id",
    "customers": "customer_id",
    "payments": "payment_id",
    "disputes": "dispute_id",
}

# Columns that may be null in a loaded table; every other column is required.
NULLABLE = {"disputes": ("resolution_date",)}

# Widest text each string column may hold, in characters; any string column
# not named here may hold 20.
MAX_LENGTHS = {
    "merchant_country": 2, "customer_country": 2, "issuer_country": 2,
    "billing_country": 2, "ip_country": 2,
    "currency": 3,
    "merchant_id": 10, "customer_id": 10, "dispute_id": 10,
    "payment_id": 12,
    "industry": 50, "decline_reason": 50, "dispute_reason": 50,
    "merchant_name": 100,
    "payment_method": 30, "platform_type": 30, "authentication_result": 30,
    "refund_status": 30,
}
DEFAULT_MAX_LENGTH = 20
