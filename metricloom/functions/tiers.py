"""Customer tiers from account balance, and tier lookups by customer id text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.operators.skew import salted_join

# Tier thresholds on account balance: above 9000 is Enterprise, above 5000 is
# Business, anything else (exactly 5000, negatives and NULL) is Starter.
ENTERPRISE_ABOVE = 9000
BUSINESS_ABOVE = 5000


def customer_tier(balance="c_acctbal") -> Column:
    """Tier name for an account balance; never NULL."""
    b = F.col(balance) if isinstance(balance, str) else balance
    return (
        F.when(b > ENTERPRISE_ABOVE, F.lit("Enterprise"))
        .when(b > BUSINESS_ABOVE, F.lit("Business"))
        .otherwise(F.lit("Starter"))
    )


def customer_id_is_valid(text="customer_id") -> Column:
    """True when the trimmed text is one or more ASCII digits; NULL for NULL."""
    t = F.col(text) if isinstance(text, str) else text
    return F.trim(t).rlike(r"\A[0-9]+\z")


def customer_key_from_text(text="customer_id") -> Column:
    """The customer key named by an id text, or NULL when it is not a valid id.

    Leading zeros are allowed.  A number too large for a ``bigint`` key names
    no customer, so it also gives NULL (never an error).
    """
    t = F.col(text) if isinstance(text, str) else text
    digits = F.regexp_replace(F.trim(t), "^0+(?=[0-9])", "")
    return F.when(
        customer_id_is_valid(t) & (F.length(digits) <= 19), digits.try_cast("bigint")
    )


def with_tier(requests: DataFrame, customers: DataFrame, id_col: str = "customer_id") -> DataFrame:
    """Attach ``tier`` and ``id_error`` to rows that name a customer by id text.

    The tier is computed on the customer side before a left join, so ids that
    name no customer get a NULL tier rather than the default tier.  In a
    table of requests, a customer that many of them name is split over
    several tasks; a stream joins each micro-batch as it is.
    """
    tiers = customers.select(
        F.col("c_custkey").alias("_custkey"), customer_tier("c_acctbal").alias("tier")
    )
    keyed = requests.withColumn("_tier_key", customer_key_from_text(id_col)).withColumn(
        "id_error", F.coalesce(~customer_id_is_valid(id_col), F.lit(False))
    )
    if keyed.isStreaming:
        joined = keyed.join(tiers, F.col("_tier_key") == F.col("_custkey"), "left")
    else:
        joined = salted_join(keyed, tiers, "_tier_key", "_custkey")
    return joined.drop("_tier_key", "_custkey")


def register_tier_function(spark: SparkSession, customers_view: str, name: str = "get_customer_tier") -> None:
    """Register a SQL function ``name(customer_id STRING) RETURNS STRING``.

    It looks the customer up in the temporary view ``customers_view`` and
    returns its tier.  A NULL id and an unknown one give NULL; an id that is
    not a whole number is an error.  Usable on literals and on columns.
    """
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(customer_id STRING)
        RETURNS STRING
        RETURN SELECT MAX(CASE WHEN c_acctbal > {ENTERPRISE_ABOVE} THEN 'Enterprise'
                           WHEN c_acctbal > {BUSINESS_ABOVE} THEN 'Business'
                           ELSE 'Starter' END)
               FROM {customers_view}
               WHERE c_custkey = CASE WHEN trim(customer_id) RLIKE r'\\A-?[0-9]+\\z' THEN TRY_CAST(trim(customer_id) AS BIGINT)
                                      WHEN customer_id IS NOT NULL
                                      THEN CAST(raise_error('customer id is not a number: ' || customer_id) AS BIGINT) END
        """
    )
