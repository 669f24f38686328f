"""Run the end-to-end pipeline as one job, from raw data to recommendations and chart data."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fundlens.plans import cleaning, exploration, ingestion, loading, risk, scoring
from fundlens.plans.summaries import summary
from fundlens.sources import storage
from fundlens.sources.folders import OutputFolder

log = logging.getLogger(__name__)

PROGRESS_FOLDER = "_refresh"


def run_full_refresh(
    spark: SparkSession,
    raw_dir: str,
    processed_dir: str,
    warehouse_dir: str,
    report_dir: str,
    from_start: bool = False,
) -> DataFrame:
    """Run the seven stages in order and return the row count of each stage's result.

    A stage failure aborts the run. A stage is marked complete only after all its outputs are
    written, and the next call resumes at the first incomplete stage. After a complete run, or
    with ``from_start`` (e.g. when the raw data has changed), all stages run again.

    The analyses read prices from the warehouse, which is loaded from the raw folder. The processed
    prices are gap-filled over non-trading days and would distort both.
    """
    processing_args = (spark, raw_dir, processed_dir)
    report_args = (spark, raw_dir, report_dir, warehouse_dir)
    stages: dict[str, Callable[[], DataFrame]] = {
        "ingest_nav_payloads": partial(ingestion.ingest_nav_payloads, *processing_args),
        "clean_raw_folder": partial(cleaning.clean_raw_folder, *processing_args),
        "load_warehouse": partial(
            loading.load_warehouse, spark, raw_dir, warehouse_dir
        ),
        "fund_scorecard": partial(scoring.run_scorecard, *report_args),
        "run_risk_analytics": partial(risk.run_risk_analytics, *report_args),
        "peer_recommendations": partial(_publish_peers, spark, raw_dir, report_dir),
        "run_exploration": partial(exploration.run_exploration, *report_args),
    }
    progress_dir = storage.join(report_dir, PROGRESS_FOLDER)
    run_id, completed = _read_latest_run(spark, progress_dir)
    if from_start or completed.keys() >= stages.keys():
        run_id, completed = run_id + 1, {}

    for name, stage in stages.items():
        if name in completed:
            log.info("%s finished earlier and is skipped", name)
            continue
        completed[name] = stage().count()
        marker = storage.join(
            progress_dir, f"{run_id:06d}", f"{name}-{completed[name]}"
        )
        storage.create_marker(spark, marker)
        log.info("%s finished with %d rows", name, completed[name])
    rows = [
        (number, name, completed[name]) for number, name in enumerate(stages, start=1)
    ]
    return summary(spark, rows, "stage_no int, stage_name string, result_rows bigint")


def _read_latest_run(
    spark: SparkSession, progress_dir: str
) -> tuple[int, dict[str, int]]:
    """Return the latest run's ID and the row count of each stage it completed."""
    run_ids = [
        int(name) for name in storage.list_names(spark, progress_dir) if name.isdigit()
    ]
    run_id = max(run_ids, default=1)
    markers = storage.list_names(spark, storage.join(progress_dir, f"{run_id:06d}"))
    return run_id, {
        name: int(count) for name, count in (marker.split("-") for marker in markers)
    }


def _publish_peers(spark: SparkSession, raw_dir: str, report_dir: str) -> DataFrame:
    peers = scoring.recommend_peers(spark, raw_dir, report_dir)
    return OutputFolder(spark, report_dir).write_parquet("peer_recommendations", peers)
