"""Registry of streaming jobs and the entry point for running one on a landing directory."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fundlens.errors import MissingInputError
from fundlens.sources import schemas
from fundlens.sources.folders import InputFolder
from fundlens.sources.tables import Table
from fundlens.streaming import prices, transactions
from fundlens.streaming.runner import read_landing_stream


class StreamJob(NamedTuple):
    """A job's streaming source, start function, main output table and static inputs."""

    source: schemas.Layout
    start: Callable[..., StreamingQuery]
    result: schemas.Layout
    at_rest: tuple[schemas.Layout, ...] = ()


STREAM_JOBS = {
    "transactions": StreamJob(
        schemas.INVESTOR_TRANSACTIONS,
        transactions.load_transactions,
        transactions.TRANSACTIONS,
        at_rest=(schemas.FUND_MASTER,),
    ),
    "daily-flows": StreamJob(
        schemas.INVESTOR_TRANSACTIONS,
        transactions.track_daily_flows,
        transactions.DAILY_FLOWS,
    ),
    "sip-continuity": StreamJob(
        schemas.INVESTOR_TRANSACTIONS,
        transactions.track_sip_continuity,
        transactions.SIP_STATUS,
    ),
    "current-prices": StreamJob(
        schemas.NAV_PAYLOADS, prices.track_current_prices, prices.CURRENT_PRICES
    ),
    "drawdowns": StreamJob(
        schemas.NAV_HISTORY, prices.track_drawdowns, prices.DRAWDOWNS
    ),
}


def run_stream(
    spark: SparkSession,
    job: str,
    landing_dir: str,
    stream_dir: str,
    raw_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run the named streaming job on the Parquet files in ``landing_dir``.

    Without an ``interval``, process all available files, stop, and return the main output table.
    ``raw_dir`` contains the fund master, which only the ``transactions`` job requires.
    """
    source_layout, start_query, result_layout, static_layouts = STREAM_JOBS[job]
    if static_layouts and raw_dir is None:
        raise MissingInputError(
            f"The job {job} needs the folder that holds {static_layouts[0].name}"
        )
    stream_df = read_landing_stream(spark, landing_dir, source_layout, files_per_batch)
    static_dfs = [InputFolder(spark, raw_dir).read(layout) for layout in static_layouts]
    start_query(stream_df, *static_dfs, stream_dir, interval).awaitTermination()
    return Table(spark, stream_dir, result_layout).read()
