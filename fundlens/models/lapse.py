"""Predict which investors are about to stop their systematic investment plans (SIPs).

Snapshots of active investors are built for several historical dates, each early enough for its
label to be known by the cut-off. A logistic regression is trained on those snapshots and scores
the snapshot at the cut-off date. No data after the cut-off is read.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    lit,
    log,
    log1p,
    rint,
    when,
)

from fundlens.analytics.investors import (
    MAX_HEALTHY_GAP_DAYS,
    MIN_REGULAR_SIPS,
    get_valid_sips,
)
from fundlens.conventions import CALENDAR_DAYS_PER_YEAR
from fundlens.runtime import materialize, small_tasks

LAPSE_CUTOFF = date(2025, 9, 30)

# An investor has lapsed after this many days without a SIP payment.
LAPSE_DAYS = 90
TRAINING_SNAPSHOTS = 8

_DAYS_PER_MONTH = CALENDAR_DAYS_PER_YEAR / 12
_FEATURE_LOOKBACK_DAYS = 730


def predict_lapses(
    transactions: DataFrame,
    cutoff: date = LAPSE_CUTOFF,
    lapse_days: int = LAPSE_DAYS,
    num_snapshots: int = TRAINING_SNAPSHOTS,
) -> DataFrame:
    """Predict the probability that each active regular investor lapses right after ``cutoff``.

    If the training data has only one class, every investor gets the smoothed historical lapse rate.
    """
    interval = timedelta(days=lapse_days + 1)
    snapshot_dates = [cutoff - interval * i for i in range(num_snapshots + 1)]
    with small_tasks(transactions.sparkSession, transactions):
        snapshots = materialize(
            build_active_investor_snapshots(transactions, snapshot_dates, lapse_days)
        )
    features = _feature_columns()
    features_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(snapshots.withColumns(features))
    train_df = features_df.filter(col("snapshot") < cutoff)
    scoring_df = features_df.filter(col("snapshot") == cutoff)

    num_examples, num_lapses = train_df.agg(
        count("*"), count_if(col("lapsed") == 1)
    ).first()
    if 0 < num_lapses < num_examples:
        # The L2 penalty is a standard normal prior on each weight; its effect shrinks with more data.
        model = LogisticRegression(
            labelCol="lapsed", regParam=1 / num_examples, tol=1e-4
        ).fit(train_df)
        scoring_df = model.transform(scoring_df)
        probability = vector_to_array(col("probability"))[1]
    else:
        probability = lit((num_lapses + 1) / (num_examples + 2))
    return scoring_df.select(
        "investor_id",
        "sip_count",
        "last_sip_date",
        probability.alias("lapse_probability"),
    )


def build_active_investor_snapshots(
    transactions: DataFrame, snapshot_dates: Sequence[date], lapse_days: int
) -> DataFrame:
    """Return the active regular investors and their payment statistics as of each snapshot date.

    A plan is one investor's SIPs into one fund. ``lapsed`` is only valid for snapshots at least
    ``lapse_days`` before the latest one.

    Payments are pre-aggregated by day to bound the rows per plan, then repartitioned by plan before
    being exploded across snapshots, so the exploded rows are aggregated without another shuffle.
    """
    age_days = datediff("snapshot", "transaction_date")
    is_observed = age_days >= 0
    in_lookback = age_days.between(0, _FEATURE_LOOKBACK_DAYS)
    plans = (
        get_valid_sips(transactions)
        .filter(col("transaction_date") <= max(snapshot_dates))
        .groupBy("investor_id", "amfi_code", "transaction_date")
        .agg(count("*").alias("paid"))
        .repartition("investor_id", "amfi_code")
        .withColumn("snapshot", explode(lit(list(snapshot_dates))))
        .filter(age_days >= -lapse_days)
        .groupBy("investor_id", "snapshot", "amfi_code")
        .agg(
            F.sum(when(is_observed, col("paid")).otherwise(0)).alias("payments"),
            F.sum(when(in_lookback, col("paid")).otherwise(0)).alias("recent_payments"),
            F.min(when(is_observed, age_days)).alias("newest"),
            F.max(when(in_lookback, age_days)).alias("oldest"),
            F.max(~is_observed).alias("continued"),
        )
    )
    is_active = col("newest") <= MAX_HEALTHY_GAP_DAYS
    instalments_due = rint((col("oldest") - col("newest")) / _DAYS_PER_MONTH) + 1
    instalments_skipped = greatest(instalments_due - col("recent_payments"), lit(0.0))
    return (
        plans.groupBy("investor_id", "snapshot")
        .agg(
            F.sum("payments").alias("sip_count"),
            F.min("newest").alias("days_silent"),
            count_if(is_active).alias("running_plans"),
            count_if(~is_active & (col("newest") <= lapse_days)).alias("overdue_plans"),
            count_if(
                col("newest").between(lapse_days + 1, _FEATURE_LOOKBACK_DAYS)
            ).alias("ended_plans"),
            F.sum(instalments_due).alias("due"),
            F.sum(instalments_skipped).alias("skipped"),
            (~F.max("continued")).cast("double").alias("lapsed"),
        )
        .filter((col("sip_count") >= MIN_REGULAR_SIPS) & (col("running_plans") > 0))
        .withColumn("last_sip_date", date_sub("snapshot", "days_silent"))
    )


def _feature_columns() -> dict[str, Column]:
    return {
        "silence": col("days_silent") / MAX_HEALTHY_GAP_DAYS,
        "payment_overdue": (col("days_silent") > _DAYS_PER_MONTH).cast("double"),
        "reliance_on_one_plan": 1 / col("running_plans"),
        "other_plans_overdue": log1p("overdue_plans"),
        "other_plans_ended": log1p("ended_plans"),
        "experience": log("sip_count"),
        "share_skipped": col("skipped") / col("due"),
    }
