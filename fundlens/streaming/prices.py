"""Streaming jobs that track each fund's current price and drawdown."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    greatest,
    least,
    lit,
    max_by,
    struct,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from fundlens.cleaning.prices import get_published_prices, filter_valid_deliveries
from fundlens.functions.dates import parse_date
from fundlens.functions.finance import relative_change
from fundlens.functions.numbers import parse_plain_decimal
from fundlens.operators.timeseries import expanding_window
from fundlens.sources.payloads import parse_fetches, get_failed_fetches
from fundlens.sources.schemas import NAV_HISTORY, Bucketing, Layout
from fundlens.streaming.runner import MicroBatch, start_job

_FUND_BUCKET_WIDTH = 128

CURRENT_PRICES = Layout(
    "current_prices",
    {
        "scheme_code": "bigint",
        "fetch_count": "bigint",
        "failed_count": "bigint",
        "current_fetched_at": "timestamp",
        "current_fetch_id": "bigint",
        "latest_date": "date",
        "latest_nav": "double",
    },
    key=("scheme_code",),
    bucketed_by=Bucketing("scheme_code", _FUND_BUCKET_WIDTH),
)
UNUSABLE_FETCHES = Layout(
    "unusable_fetches",
    {
        "fetch_id": "bigint",
        "scheme_code": "bigint",
        "fetched_at": "timestamp",
        "status_code": "int",
        "reason": "string",
    },
)

PRICE_LOG = Layout(
    "price_log",
    NAV_HISTORY.columns,
    bucketed_by=Bucketing("amfi_code", _FUND_BUCKET_WIDTH),
    sorted_by=("amfi_code",),
)
DRAWDOWNS = Layout(
    "drawdowns",
    {
        "amfi_code": "bigint",
        "last_date": "date",
        "last_nav": "double",
        "peak_nav": "double",
        "current_drawdown": "double",
        "max_drawdown": "double",
    },
    key=("amfi_code",),
    bucketed_by=PRICE_LOG.bucketed_by,
)


def track_current_prices(
    arrivals: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each fund's latest price and fetch counts into ``current_prices``.

    The price comes from the fund's latest successful fetch, regardless of arrival order. Fetches
    that returned no prices are appended to ``unusable_fetches`` with the failure reason.
    """

    def write_batch(batch: MicroBatch) -> None:
        batch.append(UNUSABLE_FETCHES, get_failed_fetches(batch.rows))
        batch_keys = batch.rows.select("scheme_code").distinct()
        stored_states = batch.read_near(CURRENT_PRICES, batch_keys).join(
            batch_keys, "scheme_code", "left_semi"
        )
        new_states = batch.rows.select(*CURRENT_PRICES.columns)
        batch.upsert(
            CURRENT_PRICES, _merge_price_states(stored_states.unionByName(new_states))
        )

    return start_job(
        _with_price_state(parse_fetches(arrivals)), folder, write_batch, interval
    )


def track_drawdowns(
    arrivals: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each fund's current and maximum drawdown into ``drawdowns``.

    A fund is updated incrementally if all its new prices are dated after its last stored price.
    A late or restated price may invalidate a peak, so the affected fund alone is recomputed from
    its bucket of ``price_log``.
    """

    def write_batch(batch: MicroBatch) -> None:
        earliest_dates = batch.rows.groupBy("amfi_code").agg(
            F.min("date").alias("earliest_new")
        )
        stored_states = batch.read_near(DRAWDOWNS, batch.rows).join(
            earliest_dates, "amfi_code"
        )
        is_in_order = col("earliest_new") > col("last_date")
        stale_states = stored_states.filter(~is_in_order)
        history = batch.read_near(PRICE_LOG, stale_states).join(
            stale_states, "amfi_code", "left_semi"
        )
        prices = get_published_prices(history.unionByName(batch.rows))
        batch.append(PRICE_LOG, batch.rows)
        batch.upsert(
            DRAWDOWNS, _update_drawdowns(prices, stored_states.filter(is_in_order))
        )

    deliveries = filter_valid_deliveries(arrivals).select(*PRICE_LOG.columns)
    return start_job(deliveries, folder, write_batch, interval)


def _with_price_state(fetches: DataFrame) -> DataFrame:
    """Add the ``current_prices`` columns, computed independently for each fetch."""
    parsed_items = transform(
        "items",
        lambda item: struct(
            parse_date(item["date"]).alias("date"),
            parse_plain_decimal(item["nav"]).alias("nav"),
        ),
    )
    valid_items = F.filter(
        parsed_items, lambda item: item["date"].isNotNull() & (item["nav"] > 0)
    )
    is_successful = col("reason").isNull()
    return (
        fetches.withColumn("latest", when(is_successful, array_max(valid_items)))
        .withColumns(
            {
                "fetch_count": lit(1),
                "failed_count": (~is_successful).cast("int"),
                "current_fetched_at": when(is_successful, col("fetched_at")),
                "current_fetch_id": when(is_successful, col("fetch_id")),
                "latest_date": col("latest.date"),
                "latest_nav": col("latest.nav"),
            }
        )
        .drop("items", "latest")
    )


def _merge_price_states(states: DataFrame) -> DataFrame:
    latest_fetch = F.max(
        struct("current_fetched_at", "current_fetch_id", "latest_date", "latest_nav")
    )
    return (
        states.groupBy("scheme_code")
        .agg(
            F.sum("fetch_count").alias("fetch_count"),
            F.sum("failed_count").alias("failed_count"),
            latest_fetch.alias("newest"),
        )
        .select("scheme_code", "fetch_count", "failed_count", "newest.*")
    )


def _update_drawdowns(prices: DataFrame, previous_states: DataFrame) -> DataFrame:
    """Compute ``drawdowns`` rows from prices, resuming from each fund's previous state, if any."""
    previous_extremes = previous_states.select(
        "amfi_code",
        col("peak_nav").alias("old_peak"),
        col("max_drawdown").alias("old_worst"),
    )
    running_peak = greatest(
        "old_peak", F.max("nav").over(expanding_window("amfi_code"))
    )
    last_nav = max_by("nav", "date")
    return (
        prices.join(previous_extremes, "amfi_code", "left")
        .withColumn("peak", running_peak)
        .groupBy("amfi_code")
        .agg(
            F.max("date").alias("last_date"),
            last_nav.alias("last_nav"),
            F.max("peak").alias("peak_nav"),
            relative_change(last_nav, F.max("peak")).alias("current_drawdown"),
            F.min(least("old_worst", relative_change("nav", "peak"))).alias(
                "max_drawdown"
            ),
        )
    )
