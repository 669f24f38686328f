"""Publish the datasets for the exploratory charts."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fundlens.analytics import correlation, exploration, holdings
from fundlens.data import FundData
from fundlens.operators.repeats import distinct_rows
from fundlens.plans.summaries import summary
from fundlens.runtime import cached, run_concurrently
from fundlens.sources import schemas
from fundlens.sources.folders import OutputFolder

INPUTS = (
    schemas.FUND_MASTER,
    schemas.NAV_HISTORY,
    schemas.AUM_BY_FUND_HOUSE,
    schemas.MONTHLY_SIP_INFLOWS,
    schemas.CATEGORY_INFLOWS,
    schemas.INDUSTRY_FOLIO_COUNT,
    schemas.INVESTOR_TRANSACTIONS,
    schemas.PORTFOLIO_HOLDINGS,
)


def run_exploration(
    spark: SparkSession, raw_dir: str, report_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish one dataset per exploratory chart and return their row counts.

    Prices are read from the warehouse if ``warehouse_dir`` is set.
    """

    def publish(name: str) -> int:
        return (
            OutputFolder(spark, report_dir).write_parquet(name, charts[name]()).count()
        )

    with chart_builders(FundData(spark, raw_dir, warehouse_dir)) as charts:
        counts = run_concurrently(
            spark, {name: partial(publish, name) for name in charts}
        )
    return summary(spark, counts.items(), "output_name string, row_count bigint")


@contextmanager
def chart_builders(data: FundData) -> Iterator[dict[str, Callable[[], DataFrame]]]:
    """Yield a builder per chart dataset, caching prices and transactions within the context."""
    data.require(*INPUTS)
    source_df = data.transactions_with_repeats(
        "transaction_type", "amount", "state", "age_group"
    )
    with (
        cached(data.prices()) as prices,
        cached(distinct_rows(source_df, "transaction_id")) as transactions,
    ):
        yield {
            "nav_trend": partial(exploration.nav_trend, prices, data.master()),
            "return_correlation": partial(
                correlation.correlation_matrix, prices, data.master()
            ),
            "age_group_share": partial(exploration.age_group_share, transactions),
            "sip_ticket_distribution": partial(
                exploration.sip_ticket_distribution, transactions
            ),
            "capital_by_state": partial(exploration.capital_by_state, transactions),
            "sector_allocation": partial(holdings.sector_allocation, data.holdings()),
            "aum_by_year": partial(
                exploration.aum_by_year, data.read(schemas.AUM_BY_FUND_HOUSE)
            ),
            "sip_inflow_trend": partial(
                exploration.sip_inflow_trend, data.read(schemas.MONTHLY_SIP_INFLOWS)
            ),
            "category_inflow_matrix": partial(
                exploration.category_inflow_matrix, data.read(schemas.CATEGORY_INFLOWS)
            ),
            "folio_trend": partial(
                exploration.folio_trend, data.read(schemas.INDUSTRY_FOLIO_COUNT)
            ),
        }
