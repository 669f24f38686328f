"""Composite fund scores, benchmark comparison of the top funds, and peer recommendations."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
    when,
)

from fundlens.analytics.benchmarks import get_index_closes
from fundlens.cleaning.funds import get_fund_attributes
from fundlens.conventions import MARKET_INDEX
from fundlens.operators.joins import join_aggregate
from fundlens.operators.ranking import top_per_group, with_percentile_rank
from fundlens.operators.timeseries import rebase
from fundlens.runtime import materialize

# Weight of each metric's percentile rank in the composite score.
SCORE_WEIGHTS = {
    "cagr": 0.30,
    "sharpe_ratio": 0.25,
    "alpha": 0.20,
    "expense_ratio_pct": 0.15,
    "max_drawdown": 0.10,
}
LOWER_IS_BETTER = ("expense_ratio_pct", "tracking_error")

COMPARISON_START = date(2023, 1, 1)


def score_funds(
    metrics: DataFrame,
    weights: Mapping[str, float] = SCORE_WEIGHTS,
    per: Sequence[str] = (),
) -> DataFrame:
    """Score funds from 0 to 100 by the weighted sum of their percentile ranks.

    Metrics are rounded to 10 decimals before ranking. A fund with a missing metric gets a null
    score but is still ranked on the others. ``metrics`` is read several times and should be
    materialized. Rankings are partitioned by the ``per`` columns.
    """
    keys = ["amfi_code", *per]
    signed_metrics = [
        F.round(-col(name) if name in LOWER_IS_BETTER else col(name), 10).alias(name)
        for name in weights
    ]
    unpivoted = metrics.unpivot(keys, signed_metrics, "measure", "merit")
    weighted_ranks = [
        weight * F.max(when(col("measure") == name, col("percentile_rank")))
        for name, weight in weights.items()
    ]
    scores = (
        with_percentile_rank(unpivoted, [*per, "measure"], "merit")
        .groupBy(keys)
        .agg((100 * sum(weighted_ranks)).alias("composite_score"))
    )
    return metrics.join(scores, keys).select(
        *keys, "scheme_name", "composite_score", "cagr", "sharpe_ratio", "sortino_ratio"
    )


def compare_top_funds_to_index(
    scorecard: DataFrame,
    prices: DataFrame,
    indices: DataFrame,
    count: int = 5,
    start_date: date = COMPARISON_START,
    index: str = MARKET_INDEX,
) -> DataFrame:
    """Return price series for the top ``count`` funds by score and one index, rebased to 100."""
    top_scores = scorecard.orderBy(score_descending(), "amfi_code").limit(count)
    top_funds = broadcast(materialize(top_scores.select("amfi_code", "scheme_name")))
    # Spark pushes the semi join below aggregations, so only these funds' prices are deduplicated.
    fund_series = (
        prices.join(top_funds, "amfi_code", "left_semi")
        .join(top_funds, "amfi_code")
        .select(
            col("amfi_code").cast("string").alias("series"),
            "date",
            "scheme_name",
            "nav",
        )
    )
    index_series = get_index_closes(indices.filter(col("index_name") == index)).toDF(
        "series", "date", "nav"
    )
    all_series = fund_series.unionByName(index_series, allowMissingColumns=True)
    return rebase(all_series, "series", "nav", start_date).drop("nav")


def recommend_peers(
    scorecard: DataFrame,
    master: DataFrame,
    count: int = 3,
    target: int | None = None,
    peer_column: str = "category",
) -> DataFrame:
    """Return the top ``count`` peers of ``target``, or of every scored fund if it is None.

    Peers are other funds with the same ``peer_column`` value, ranked by highest score, then lowest
    expense ratio. Any fund's top peers are among the top ``count + 1`` of its group, so each fund
    is joined only to that shortlist.
    """
    output_cols = ["amfi_code", "scheme_name", "composite_score", "expense_ratio_pct"]
    candidates = (
        scorecard.select("amfi_code", "composite_score")
        .join(
            get_fund_attributes(
                master, peer_column, "scheme_name", "expense_ratio_pct"
            ),
            "amfi_code",
        )
        .filter(col(peer_column).isNotNull())
    )
    sort_order = [score_descending(), asc_nulls_last("expense_ratio_pct"), "amfi_code"]
    shortlists = (
        top_per_group(candidates, [peer_column], sort_order, count + 1, "place")
        .groupBy(peer_column)
        .agg(sort_array(collect_list(struct("place", *output_cols))).alias("shortlist"))
    )
    targets = candidates.select(col("amfi_code").alias("target_amfi"), peer_column)
    if target is not None:
        targets = targets.filter(col("target_amfi") == target)
    peers = F.filter("shortlist", lambda peer: peer["amfi_code"] != col("target_amfi"))
    return (
        join_aggregate(targets, shortlists, peer_column)
        .select(
            "target_amfi", posexplode(F.slice(peers, 1, count)).alias("offset", "peer")
        )
        .select("target_amfi", (col("offset") + 1).alias("peer_rank"), "peer.*")
        .drop("place")
    )


def score_descending() -> Column:
    """Sort by descending score, rounded to 8 decimals so floating-point error cannot break ties."""
    return F.round("composite_score", 8).desc_nulls_last()
