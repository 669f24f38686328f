"""Run the risk analytics: fund tail risk, investor SIP continuity and portfolio concentration."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fundlens.analytics import holdings, investors, risk
from fundlens.data import FundData
from fundlens.plans.summaries import summary
from fundlens.runtime import cached
from fundlens.sources import schemas
from fundlens.sources.folders import OutputFolder

log = logging.getLogger(__name__)

INPUTS = (
    schemas.NAV_HISTORY,
    schemas.FUND_MASTER,
    schemas.INVESTOR_TRANSACTIONS,
    schemas.PORTFOLIO_HOLDINGS,
)


def run_risk_analytics(
    spark: SparkSession, raw_dir: str, report_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the six risk outputs and return their row counts.

    Prices and transactions are cleaned once for all outputs, or read from the given warehouse.
    """
    data = FundData(spark, raw_dir, warehouse_dir)
    with (
        shared_inputs(data) as (returns, transactions),
        cached(investors.sip_continuity(transactions)) as continuity,
    ):
        counts = OutputFolder(spark, report_dir).publish(
            {
                "var_cvar_report": risk.fund_tail_risk(returns, data.master()),
                "rolling_sharpe": risk.rolling_sharpe(returns),
                "investor_cohorts": investors.investor_cohorts(transactions),
                "sip_continuity": continuity,
                "portfolio_hhi": holdings.portfolio_hhi(data.holdings(), data.master()),
                "at_risk_investors": investors.at_risk_investors(continuity),
            },
            as_csv={"var_cvar_report"},
        )
    log.info("%d regular SIP investors are at risk", counts["at_risk_investors"])
    return summary(spark, counts.items(), "output_name string, row_count bigint")


@contextmanager
def shared_inputs(data: FundData) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the calendar returns and transactions, cached for reuse within the context."""
    data.require(*INPUTS)
    with (
        cached(data.calendar_returns()) as returns,
        cached(data.transactions(*investors.SIP_COLUMNS, "amount")) as transactions,
    ):
        yield returns, transactions
