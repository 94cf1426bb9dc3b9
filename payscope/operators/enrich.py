"""Derived payment columns and the two enrichment joins.

``enriched_payments`` is the reporting base: loaded payments inner-joined to
their merchant and customer and left-joined to their dispute. ``analysis_table``
is the exploratory base: every keyed payment survives, with null attributes
where a dimension row is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.skew import broadcast_limit, estimated_bytes
from payscope.sources.star import LoadedTables

APPROVED = "Approved"
DECLINED = "Declined"


def with_time_keys(df: DataFrame) -> DataFrame:
    """Add ``transaction_date`` and ``transaction_month`` (``yyyy-MM``, year kept)."""
    ts = F.col("transaction_timestamp")
    return df.withColumns({
        "transaction_date": F.to_date(ts),
        "transaction_month": F.date_format(ts, "yyyy-MM"),
    })


def with_outcome_flags(df: DataFrame) -> DataFrame:
    """Add ``approved_flag``, ``declined_flag`` and ``has_dispute`` as 0/1 ints.

    Statuses compare exactly: ``approved`` or ``Pending`` set neither flag.
    """
    status = F.col("authorisation_status")
    return df.withColumns({
        "approved_flag": F.when(status == APPROVED, 1).otherwise(0),
        "declined_flag": F.when(status == DECLINED, 1).otherwise(0),
        "has_dispute": F.when(F.col("dispute_id").isNotNull(), 1).otherwise(0),
    })


def with_approved_money(df: DataFrame) -> DataFrame:
    """Add ``approved_amount`` and ``gross_processing_revenue`` (fees on approvals only)."""
    approved = F.col("authorisation_status") == APPROVED
    zero = F.lit(0).cast("decimal(15,2)")
    return df.withColumns({
        "approved_amount": F.when(approved, F.col("amount")).otherwise(zero),
        "gross_processing_revenue": F.when(approved, F.col("processing_fee")).otherwise(zero),
    })


def with_fraud_amount(df: DataFrame) -> DataFrame:
    """Add ``fraud_amount``: the face value of confirmed fraud, recoveries ignored."""
    zero = F.lit(0).cast("decimal(15,2)")
    return df.withColumn("fraud_amount",
                         F.when(F.col("confirmed_fraud") == 1, F.col("amount")).otherwise(zero))


def attribute_losses(df: DataFrame) -> DataFrame:
    """Split losses into fraud and non-fraud dispute losses; a row never has both.

    Fraud that was disputed costs its net dispute loss, undisputed fraud its
    amount; a disputed non-fraud payment costs its net dispute loss.
    """
    fraud = F.col("confirmed_fraud") == 1
    disputed = F.col("dispute_id").isNotNull()
    zero = F.lit(0).cast("decimal(15,2)")
    return df.withColumns({
        "modelled_fraud_loss": (F.when(fraud & disputed, F.col("net_dispute_loss"))
                                .when(fraud, F.col("amount")).otherwise(zero)),
        "modelled_nonfraud_dispute_loss": F.when((F.col("confirmed_fraud") == 0) & disputed,
                                                 F.col("net_dispute_loss")).otherwise(zero),
    })


def fill_dispute_defaults(df: DataFrame) -> DataFrame:
    """Zero the missing dispute money and label missing reasons and statuses ``No Dispute``."""
    zero = F.lit(0).cast("decimal(15,2)")
    return df.withColumns({
        "disputed_amount": F.coalesce("disputed_amount", zero),
        "dispute_fee": F.coalesce("dispute_fee", zero),
        "dispute_reason": F.coalesce("dispute_reason", F.lit("No Dispute")),
        "dispute_status": F.coalesce("dispute_status", F.lit("No Dispute")),
    })


MERCHANT_ATTRIBUTES = ["merchant_name", "industry", "merchant_country", "merchant_size",
                       "risk_category", "platform_type", "reserve_rate",
                       "expected_monthly_volume"]
CUSTOMER_ATTRIBUTES = ["customer_country", "account_created_at", "customer_segment",
                       "historical_orders", "historical_chargebacks", "email_age_days",
                       "usual_device_id", "lifetime_value"]
DISPUTE_COLUMNS = ["dispute_id", "dispute_date", "dispute_reason", "disputed_amount",
                   "dispute_fee", "dispute_status", "resolution_date", "recovered_amount",
                   "net_dispute_loss"]


def enriched_payments(loaded: LoadedTables, customers: bool = True) -> DataFrame:
    """Loaded payments with merchant, customer and dispute attributes and report columns.

    The inner joins to the loaded dimensions are themselves the load rule on
    unknown merchants and customers, so no separate semi join runs; they are
    salted on hot merchants and customers when a dimension is too large to
    broadcast. The merchant's ``risk_category`` is renamed
    ``merchant_risk_category``.

    With ``customers`` false the customers' attributes are left out. Payments of
    unknown customers are still rejected, which needs no shuffle of payments.
    """
    merchants = loaded.merchants.select("merchant_id", *MERCHANT_ATTRIBUTES) \
        .withColumnRenamed("risk_category", "merchant_risk_category")
    disputes = loaded.disputes_keyed.select("payment_id", *DISPUTE_COLUMNS)
    df = loaded.join_disputes(loaded.payments_keyed, disputes)
    # Customers come first: their join may shuffle the payments, which then carry no merchant's columns.
    if customers:
        df = loaded.join_dimension(df, loaded.customers.select("customer_id", *CUSTOMER_ATTRIBUTES), "customer_id")
    else:
        df = loaded.known(df, loaded.customers, "customer_id")
    df = loaded.join_dimension(df, merchants, "merchant_id", "inner")
    return (df.transform(with_time_keys).transform(with_outcome_flags)
            .transform(with_approved_money).transform(attribute_losses))


def resolve_date_column(disputes: DataFrame,
                        candidates: tuple[str, ...] = ("dispute_created_at", "dispute_timestamp",
                                                       "dispute_date")) -> DataFrame:
    """Use the first present of ``candidates`` as the dispute date, named ``dispute_date``.

    Raises when none is present.
    """
    for name in candidates:
        if name in disputes.columns:
            others = [c for c in candidates if c != name and c in disputes.columns]
            df = disputes.drop(*others) if others else disputes
            return df.withColumn(name, F.to_date(F.col(name))) \
                .withColumnRenamed(name, "dispute_date")
    raise ValueError(f"disputes have none of the date columns {candidates}")




def analysis_table(loaded: LoadedTables, customers: bool = True, in_order: bool = False) -> DataFrame:
    """Every keyed payment left-joined to merchants, customers and disputes.

    Unmatched attributes stay null; adds the month key, outcome flags, money
    columns, ``fraud_amount`` and the dispute defaults. Only loaded disputes
    count: one on a payment with an unknown merchant or customer was rejected
    with it. The join keys are unique after loading, so no payment is
    multiplied; :func:`payscope.operators.quality.assert_joinable` checks it.

    With ``customers`` false the customers' attributes are left out, which
    spares a shuffle of payments. With ``in_order`` the rows are in timestamp
    order, ties by id.
    """
    from payscope.sources.schemas import PAYMENTS

    merchants = loaded.merchants.select("merchant_id", *MERCHANT_ATTRIBUTES)
    disputes = resolve_date_column(loaded.disputes_keyed).select("payment_id", *DISPUTE_COLUMNS)
    df = loaded.join_disputes(loaded.payments_keyed, disputes)
    if customers:
        df = loaded.join_dimension(df, loaded.customers.select("customer_id", *CUSTOMER_ATTRIBUTES), "customer_id", "left")
        df = df.withColumn("_known", F.col("customer_country").isNotNull())
    else:
        df = loaded.with_known(df, loaded.customers, "customer_id")
    # Rows are dealt by time before the merchants' columns make them longer, if that join leaves them in place.
    early = in_order and not loaded.force_salting and 0 <= estimated_bytes(merchants) <= 4 * broadcast_limit(df)
    if early:
        df = df.repartitionByRange("transaction_timestamp", "payment_id").join(F.broadcast(merchants), "merchant_id", "left")
    else:
        df = loaded.join_dimension(df, merchants, "merchant_id", "left")
    known = F.col("merchant_name").isNotNull() & F.col("_known")
    df = df.withColumns({c: F.when(known, F.col(c)) for c in DISPUTE_COLUMNS})
    df = (df.withColumn("transaction_month", F.date_format("transaction_timestamp", "yyyy-MM"))
          .transform(with_outcome_flags).transform(with_approved_money)
          .transform(with_fraud_amount).transform(fill_dispute_defaults))
    columns = ([f.name for f in PAYMENTS.fields] + MERCHANT_ATTRIBUTES + (CUSTOMER_ATTRIBUTES if customers else [])
               + DISPUTE_COLUMNS + ["transaction_month", "approved_flag", "declined_flag",
                                    "has_dispute", "approved_amount", "fraud_amount",
                                    "gross_processing_revenue"])
    rows = df.select(*columns)
    if early:
        return rows.sortWithinPartitions("transaction_timestamp", "payment_id")
    return rows.orderBy("transaction_timestamp", "payment_id") if in_order else rows


def lookup(fact: DataFrame, dim: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Attach ``columns`` of ``dim`` to ``fact`` by ``key``; NULL where the key is unknown.

    The dimension is reduced to the key and the wanted columns before the
    join, so only those bytes move.
    """
    return fact.join(dim.select(key, *columns), key, "left")


def with_processing_fee(p: DataFrame, rate=None, fixed=None) -> DataFrame:
    """Set ``processing_fee`` to ``round(amount * rate + fixed, 2)`` on every attempt."""
    from payscope.functions.rules import FEE_FIXED, FEE_RATE, expected_fee
    return p.withColumn("processing_fee",
                        expected_fee(F.col("amount"), FEE_RATE if rate is None else rate,
                                     FEE_FIXED if fixed is None else fixed)
                        .cast("decimal(15,2)"))


def with_currency(p: DataFrame, m: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Set ``currency`` from the merchant's country (NULL for a country outside the mapping)."""
    from payscope.functions.rules import expected_currency
    rows = lookup(p.drop("currency"), m, "merchant_id", ["merchant_country"])
    return rows.withColumn("currency", expected_currency(F.col("merchant_country"), mapping)) \
        .drop("merchant_country")


def with_account_age(c: DataFrame, as_of) -> DataFrame:
    """Add ``account_age_days``: whole days from account creation to ``as_of``."""
    return c.withColumn("account_age_days",
                        F.datediff(F.lit(as_of), F.col("account_created_at")))


def chronological(p: DataFrame) -> DataFrame:
    """Payments in timestamp order (ties by id) as range partitions sorted within.

    A range exchange samples the keys and sends each time span to one task,
    so ordered output is written in parallel without a single-task sort.
    """
    return (p.repartitionByRange("transaction_timestamp", "payment_id")
            .sortWithinPartitions("transaction_timestamp", "payment_id"))
