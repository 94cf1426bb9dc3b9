"""Business rules of the payment model as Column expressions.

The constants are the model's published parameters; every operator takes
them as arguments with these values as defaults.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Processing fee: 1.4% of the amount plus 0.20, in the payment's currency.
FEE_RATE = Decimal("0.014")
FEE_FIXED = Decimal("0.20")

# Currency of a payment, from the merchant's country.
COUNTRY_CURRENCY = {
    "GB": "GBP", "US": "USD", "CA": "CAD", "AU": "AUD",
    "FR": "EUR", "DE": "EUR", "NL": "EUR", "IE": "EUR", "ES": "EUR", "IT": "EUR",
}

# Typical maximum amount per merchant industry; above 65% of it an amount is "high".
INDUSTRY_AMOUNT_CAPS = {
    "Food Delivery": 60, "Gaming": 100, "Digital Products": 150, "Fashion": 200,
    "Subscription Software": 500, "Ticketing": 500, "Marketplace": 1000,
    "Electronics": 1500, "Travel": 2000,
}
HIGH_AMOUNT_SHARE = Decimal("0.65")

# Industries with elevated fraud, and the month in which their risk peaks.
RISKY_INDUSTRIES = ("Gaming", "Electronics", "Ticketing", "Travel", "Digital Products")
SEASONAL_MONTHS = (10,)

# Risk score: a base, a weight per merchant risk category, and a weight per signal.
SCORE_BASE = 5
MERCHANT_RISK_WEIGHTS = {"Low": 0, "Medium": 8, "High": 16}
SIGNAL_WEIGHTS = {
    "new_device": 15, "new_customer": 8, "cross_border": 7, "country_mismatch": 20,
    "high_velocity": 18, "chargeback_history": 12, "high_amount": 8, "risky_industry": 5,
    "seasonal_risk": 5,
}
VELOCITY_LIMIT = 3
NEW_CUSTOMER_DAYS = 90
STEP_UP_SCORE = 30
REVIEW_SCORE = 60
BLOCK_SCORE = 80


def lookup(mapping: dict, key: Column) -> Column:
    """``mapping[key]`` as a Column, NULL for a key not in the mapping (exact match)."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def expected_fee(amount: Column, rate: Decimal = FEE_RATE, fixed: Decimal = FEE_FIXED) -> Column:
    """``round(amount * rate + fixed, 2)`` in decimal arithmetic, halves rounded up."""
    return F.round(amount * F.lit(rate) + F.lit(fixed), 2)


def expected_currency(country: Column, mapping: dict[str, str] | None = None) -> Column:
    """Currency implied by a merchant country; NULL for a country outside the mapping."""
    return lookup(mapping or COUNTRY_CURRENCY, country)


def flag(condition: Column) -> Column:
    """A condition as an int 0/1 flag; NULL counts as 0."""
    return F.when(condition, 1).otherwise(0)


def clip(value: Column, low, high) -> Column:
    """``value`` clipped to ``[low, high]``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
