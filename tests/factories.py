"""Small made-up tables for tests: every row is invented, defaults fill unnamed columns."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from payscope.sources.schemas import SCHEMAS

D = Decimal

DEFAULTS = {
    "merchants": dict(merchant_id="M1", merchant_name="Shop", industry="Fashion",
                      merchant_country="GB", onboarding_date=dt.date(2020, 1, 1),
                      merchant_size="Small", risk_category="Low", platform_type="Direct",
                      reserve_rate=D("0.0500"), expected_monthly_volume=D("10000.00")),
    "customers": dict(customer_id="C1", customer_country="GB",
                      account_created_at=dt.date(2020, 1, 1), customer_segment="Returning",
                      historical_orders=10, historical_chargebacks=0, email_age_days=100,
                      usual_device_id="DEV1", lifetime_value=D("100.00")),
    "payments": dict(payment_id="P1", transaction_timestamp=dt.datetime(2025, 3, 1, 10, 0, 0),
                     merchant_id="M1", customer_id="C1", amount=D("100.00"), currency="GBP",
                     processing_fee=D("1.60"), payment_method="Card", card_type="Debit",
                     card_network="Visa", issuer_country="GB", billing_country="GB",
                     ip_country="GB", device_type="Mobile", device_id="DEV1", is_new_device=0,
                     is_new_customer=0, is_cross_border=0, country_mismatch_flag=0,
                     velocity_1h=1, authentication_used=0, authentication_result="Not Attempted",
                     risk_score=10, decision="Approve", authorisation_status="Approved",
                     decline_reason="Not Applicable", confirmed_fraud=0,
                     refund_status="Not Refunded"),
    "disputes": dict(dispute_id="D1", payment_id="P1", dispute_date=dt.date(2025, 3, 5),
                     dispute_reason="Fraudulent", disputed_amount=D("100.00"),
                     dispute_fee=D("15.00"), dispute_status="Lost",
                     resolution_date=dt.date(2025, 3, 20), recovered_amount=D("0.00"),
                     net_dispute_loss=D("115.00")),
    "dispute_updates": dict(dispute_id="D1", dispute_status="Won",
                            resolution_date=dt.date(2025, 4, 1), recovered_amount=D("100.00"),
                            updated_at=dt.datetime(2025, 4, 1, 9, 0, 0)),
    "payment_files": dict(file_name="f1.csv", line_no=1, line="",
                          received_at=dt.datetime(2025, 6, 1, 0, 0, 0)),
    "currency_rates": dict(currency_code="GBP", currency_name="Pound sterling",
                           gbp_conversion_rate=D("1.000000"), rate_year=2025,
                           rate_source="assumed"),
}


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """A DataFrame of ``table``'s declared schema; each row overrides the defaults."""
    schema = SCHEMAS[table]
    data = [tuple({**DEFAULTS[table], **row}[f.name] for f in schema.fields) for row in rows]
    return spark.createDataFrame(data, schema)


def write_tables(spark: SparkSession, folder: str, **tables: list[dict]) -> str:
    """Write the given tables (missing ones get one default row) as ``<table>.parquet``."""
    for name in SCHEMAS:
        rows = tables.get(name, [{}])
        frame(spark, name, rows).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
