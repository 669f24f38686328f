"""Point-in-time backtest of the scorecard, without look-ahead bias.

All funds are rescored at every quarter end using only the data delivered by then, and the scores
are compared with the following quarter's returns.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    quarter,
    sequence,
    struct,
    year,
)

from fundlens.analytics.benchmarks import (
    align_with_benchmarks,
    compute_benchmark_returns,
)
from fundlens.analytics.performance import compute_fund_metrics
from fundlens.analytics.scorecard import score_descending, score_funds
from fundlens.cleaning.prices import filter_valid_deliveries
from fundlens.functions import ColumnOrName
from fundlens.functions.dates import month_end, utc_date
from fundlens.functions.finance import relative_change
from fundlens.operators.ranking import with_running_count
from fundlens.runtime import materialize, repartition_by_keys

FIRST_CUTOFF = date(2022, 3, 31)
LAST_CUTOFF = date(2025, 9, 30)
QUINTILES = 5


def backtest_scorecard(
    deliveries: DataFrame,
    indices: DataFrame,
    master: DataFrame,
    start: date = FIRST_CUTOFF,
    end: date = LAST_CUTOFF,
) -> DataFrame:
    """Compute each fund's score, rank and quintile at every quarter end from ``start`` to ``end``.

    ``forward_return`` is the fund's next-quarter return, or null if it has no price that quarter.
    ``quintile_return`` is the mean forward return of its quintile. Index returns depend only on
    past data, so a single series is reused for all quarters.
    """
    group_cols = ["quarter"]
    versions = materialize(_get_quarterly_price_versions(deliveries))
    prices = _get_point_in_time_prices(
        versions, _quarter_index(lit(start)), _quarter_index(lit(end))
    )
    aligned = align_with_benchmarks(
        prices, compute_benchmark_returns(indices), per=group_cols
    )
    scores = score_funds(
        materialize(compute_fund_metrics(aligned, master, per=group_cols)),
        per=group_cols,
    )
    valid_scores = scores.select("quarter", "amfi_code", "composite_score").dropna()
    quintile = 1 + floor(QUINTILES * col("preceding") / col("total")).cast("int")
    ranked = materialize(
        with_running_count(valid_scores, group_cols, [score_descending(), "amfi_code"])
        .withColumn("quintile", quintile)
        .join(_compute_forward_returns(versions), ["amfi_code", "quarter"], "left")
    )
    # At most five rows per quarter, so this is safe to broadcast.
    quintile_returns = ranked.groupBy("quarter", "quintile").agg(
        avg("forward_return").alias("quintile_return")
    )
    return ranked.join(broadcast(quintile_returns), ["quarter", "quintile"]).select(
        month_end(3 * col("quarter") + 2).alias("cutoff_date"),
        "amfi_code",
        "composite_score",
        (col("preceding") + 1).alias("score_rank"),
        "quintile",
        "forward_return",
        "quintile_return",
    )


def _quarter_index(date_col: ColumnOrName) -> Column:
    return year(date_col) * 4 + quarter(date_col) - 1


def _get_quarterly_price_versions(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery (``winner``) per fund, date and quarter available (``known``)."""
    available_quarter = _quarter_index(greatest("date", utc_date("fetched_at")))
    return (
        filter_valid_deliveries(deliveries)
        .groupBy("amfi_code", "date", available_quarter.alias("known"))
        .agg(F.max(struct("fetched_at", "nav")).alias("winner"))
    )


def _get_point_in_time_prices(
    versions: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Explode each price version into one row per ``quarter`` end at which it was current.

    The explode runs after repartitioning by fund, so the exploded rows are never shuffled.
    """
    restated_quarter = lead("known").over(
        Window.partitionBy("amfi_code", "date").orderBy("known")
    )
    validity_ranges = repartition_by_keys(versions, "amfi_code").withColumns(
        {"since": greatest("known", start), "until": least(restated_quarter - 1, end)}
    )
    return validity_ranges.filter(col("since") <= col("until")).select(
        "amfi_code",
        "date",
        "winner.nav",
        explode(sequence("since", "until")).alias("quarter"),
    )


def _compute_forward_returns(versions: DataFrame) -> DataFrame:
    quarterly_closes = versions.groupBy(
        "amfi_code", _quarter_index("date").alias("priced")
    ).agg(F.max(struct("date", "winner"))["winner"]["nav"].alias("nav"))
    previous_nav = lag("nav").over(Window.partitionBy("amfi_code").orderBy("priced"))
    return quarterly_closes.select(
        "amfi_code",
        (col("priced") - 1).alias("quarter"),
        relative_change("nav", previous_nav).alias("forward_return"),
    )
