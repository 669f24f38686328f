"""Value at risk (VaR) of investors' current portfolios, using historical simulation.

Joining every position to every day would multiply the row count by the length of the history.
Investors are instead sorted by their largest fund and split into batches, so that adjacent
investors share most of their funds. Each batch receives its return series once and multiplies
them by a matrix of position values.

Large accounts are split into parts that fit in a batch. Each part's daily profit and loss (P&L)
is itself a series, so the next pass treats the parts as positions of the account.
"""

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    floor,
    lit,
    pandas_udf,
    pmod,
    struct,
    unix_date,
    xxhash64,
)

from fundlens.analytics.positions import get_open_positions
from fundlens.conventions import TAIL_FRACTION
from fundlens.operators.joins import join_aggregate
from fundlens.operators.ranking import with_running_count
from fundlens.runtime import materialize, register_module_by_value, repartition_by_keys

register_module_by_value(__name__)

POSITIONS_PER_BATCH = 8192
POSITIONS_PER_PART = 512

_SIMULATION_RESULT_FIELDS = {
    "investor_id": "bigint",
    "series_id": "bigint",
    "first_day": "int",
    "packed": "binary",
    "var_95": "double",
    "cvar_95": "double",
}


def compute_portfolio_value_at_risk(
    positions: DataFrame,
    returns: DataFrame,
    positions_per_batch: int = POSITIONS_PER_BATCH,
    positions_per_part: int = POSITIONS_PER_PART,
) -> DataFrame:
    """Compute each investor's portfolio value and one-day 95% VaR and CVaR as monetary amounts.

    An investor has a P&L for every day on which at least one of their funds has a return.
    Investors with no such day are excluded.
    """
    held = materialize(
        get_open_positions(positions).toDF("investor_id", "series_id", "value")
    )
    portfolio_values = held.groupBy("investor_id").agg(
        F.sum("value").alias("portfolio_value")
    )
    series = _collect_fund_return_series(returns)
    risk_dfs = []
    while not risk_dfs or not held.isEmpty():
        batched_positions = _assign_batches(
            held, positions_per_batch, positions_per_part
        )
        results = materialize(_run_historical_simulation(batched_positions, series))
        risk_dfs.append(results.select("investor_id", "var_95", "cvar_95").dropna())
        series = results.where(col("packed").isNotNull())
        held = series.select("investor_id", "series_id", lit(1.0).alias("value"))
    return portfolio_values.join(reduce(DataFrame.union, risk_dfs), "investor_id")


def _collect_fund_return_series(returns: DataFrame) -> DataFrame:
    daily_returns = collect_list(struct(unix_date("date").alias("day"), "daily_return"))
    pack_udf = pandas_udf(_pack_returns, "binary")
    return (
        returns.where(col("daily_return").isNotNull())
        .groupBy(col("amfi_code").alias("series_id"))
        .agg(F.min(unix_date("date")).alias("first_day"), daily_returns.alias("moves"))
        .withColumn("packed", pack_udf("moves.day", "moves.daily_return"))
    )


def _assign_batches(
    held: DataFrame, positions_per_batch: int, positions_per_part: int
) -> DataFrame:
    """Add ``batch``, ``place`` (an offset that identifies the part) and ``parts`` per account."""
    part_counts = held.groupBy("investor_id").agg(
        ceil(count("*") / positions_per_part).alias("parts")
    )
    split_positions = join_aggregate(held, part_counts, "investor_id").withColumn(
        "part", pmod(xxhash64("series_id"), "parts")
    )
    parts = split_positions.groupBy("investor_id", "part").agg(
        F.max(struct("value", "series_id"))["series_id"].alias("largest"),
        count("*").alias("size"),
    )
    ranked_parts = with_running_count(
        parts, [], ["largest", "investor_id", "part"], weight="size"
    )
    part_offsets = ranked_parts.select(
        "investor_id", "part", col("preceding").alias("place")
    )
    return split_positions.join(part_offsets, ["investor_id", "part"]).withColumn(
        "batch", floor(col("place") / positions_per_batch)
    )


def _run_historical_simulation(
    batched_positions: DataFrame, series: DataFrame
) -> DataFrame:
    batched_positions = materialize(batched_positions)
    batch_series_ids = batched_positions.select("batch", "series_id").distinct()
    batch_series = batch_series_ids.join(series, "series_id").select(
        col("batch").alias("needed_by"),
        col("series_id").alias("id"),
        "first_day",
        "packed",
    )
    return (
        repartition_by_keys(batched_positions, "batch")
        .groupBy("batch")
        .cogroup(repartition_by_keys(batch_series, "needed_by").groupBy("needed_by"))
        .applyInPandas(
            _simulate_batch, ", ".join(map(" ".join, _SIMULATION_RESULT_FIELDS.items()))
        )
    )


def _pack_returns(days: pd.Series, returns: pd.Series) -> pd.Series:
    """Serialize each fund's returns as one double per calendar day, with NaN for missing days.

    Each series is replicated to many batches, and bytes are much faster to copy than array elements.
    """

    def pack(fund_days: np.ndarray, fund_returns: np.ndarray) -> bytes:
        dense = np.full(np.ptp(fund_days) + 1, np.nan)
        dense[fund_days - fund_days.min()] = fund_returns
        return dense.tobytes()

    return pd.Series(map(pack, days, returns))


def _simulate_batch(held: pd.DataFrame, series: pd.DataFrame) -> pd.DataFrame:
    """Simulate a batch in blocks of adjacent parts, returning one row per part."""
    series = series.set_index("id")
    held = held[held["series_id"].isin(series.index)]
    blocks = held.groupby(held["place"] // POSITIONS_PER_PART)
    return pd.concat(
        [_simulate_block(block, series) for _, block in blocks] or [pd.DataFrame()]
    )


def _simulate_block(held: pd.DataFrame, series: pd.DataFrame) -> pd.DataFrame:
    """Compute VaR and CVaR for single-part accounts, and daily P&L per part for split accounts."""
    part_ids, first_rows, row_idx = np.unique(
        held["place"], return_index=True, return_inverse=True
    )
    series_ids, col_idx = np.unique(held["series_id"], return_inverse=True)
    exposures = np.zeros((len(part_ids), len(series_ids)))
    exposures[row_idx, col_idx] = held["value"]
    first_day, returns = _align_series(series.loc[series_ids])
    has_return = ~np.isnan(returns)
    has_pnl = (exposures > 0).astype(np.float32) @ has_return.astype(np.float32) > 0
    pnl = np.where(has_pnl, exposures @ np.where(has_return, returns, 0.0), np.nan)

    is_single_part = held["parts"].to_numpy()[first_rows] == 1
    packed = np.full(len(part_ids), None)
    packed[~is_single_part] = [row.tobytes() for row in pnl[~is_single_part]]
    risk_metrics = np.where(is_single_part, _compute_var_cvar(pnl), np.nan)
    investor_ids = held["investor_id"].to_numpy()[first_rows]
    return pd.DataFrame(
        dict(
            zip(
                _SIMULATION_RESULT_FIELDS,
                [investor_ids, part_ids, first_day, packed, *risk_metrics],
            )
        )
    )


def _align_series(series: pd.DataFrame) -> tuple[int, np.ndarray]:
    """Return the earliest day and a NaN-padded matrix starting on that day, one row per series."""
    first_day = series["first_day"].min()
    starts = series["first_day"].to_numpy()[:, None] - first_day
    ends = starts + series["packed"].str.len().to_numpy()[:, None] // 8
    days = np.arange(ends.max())
    matrix = np.full((len(series), len(days)), np.nan)
    matrix[(starts <= days) & (days < ends)] = np.frombuffer(b"".join(series["packed"]))
    return first_day, matrix


def _compute_var_cvar(pnl: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute VaR and CVaR per row, matching :func:`fundlens.analytics.risk.compute_tail_risk`."""
    quantile_idx = (np.sum(~np.isnan(pnl), axis=1) - 1) * TAIL_FRACTION
    max_idx = math.ceil(quantile_idx.max())
    row_idx = np.arange(len(pnl))
    tail = np.sort(np.partition(pnl, max_idx, axis=1)[:, : max_idx + 1], axis=1)
    lower, upper = (
        tail[row_idx, round_fn(quantile_idx).astype(int)]
        for round_fn in (np.floor, np.ceil)
    )
    value_at_risk = lower + (upper - lower) * (quantile_idx % 1)
    tail_mean = pnl.mean(axis=1, where=pnl <= lower[:, None])
    return value_at_risk, np.minimum(tail_mean, value_at_risk)
