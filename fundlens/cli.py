"""Command-line interface with one subcommand per job and arguments derived from its signature."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from fundlens.errors import FundlensError
from fundlens.plans import (
    assets,
    cleaning,
    exploration,
    findings,
    importing,
    ingestion,
    inspection,
    loading,
    refresh,
    risk,
    scoring,
    updating,
)
from fundlens.queries.catalog import all_queries, run_query
from fundlens.runtime import build_session
from fundlens.sources.csv_files import csv_writer
from fundlens.streaming.jobs import STREAM_JOBS, run_stream
from fundlens.warehouse.schema import TABLES

COMMANDS: dict[str, Callable[..., DataFrame]] = {
    "refresh": refresh.run_full_refresh,
    "ingest": ingestion.ingest_nav_payloads,
    "audit-files": ingestion.audit_transaction_files,
    "inspect": inspection.inspect_raw_folder,
    "clean": cleaning.clean_raw_folder,
    "load": loading.load_warehouse,
    "load-csv": importing.load_csv_dataset,
    "asset-history": assets.store_asset_history,
    "backfill": updating.backfill_transactions,
    "merge-corrections": updating.merge_corrections,
    "merge-prices": updating.refresh_prices,
    "orphans": loading.check_foreign_keys,
    "reports": loading.run_warehouse_reports,
    "sql": loading.query_warehouse,
    "benchmarks": scoring.export_benchmarks,
    "scorecard": scoring.run_scorecard,
    "recommend": scoring.recommend_peers,
    "risk": risk.run_risk_analytics,
    "explore": exploration.run_exploration,
    "market-findings": findings.write_market_findings,
    "risk-findings": findings.write_risk_findings,
    "stream": run_stream,
    "query": run_query,
}

ARGUMENTS = {
    "raw_dir": {"help": "folder of raw datasets, as CSV or Parquet"},
    "processed_dir": {"help": "folder for cleaned datasets and fetched prices"},
    "warehouse_dir": {"help": "folder of the star schema"},
    "report_dir": {"help": "folder of published results"},
    "quarantine_dir": {"help": "folder for rows that could not be loaded"},
    "landing_dir": {"help": "folder in which Parquet files arrive"},
    "stream_dir": {
        "help": "the streaming job's own folder, for its tables and checkpoint"
    },
    "as_of": {
        "type": date.fromisoformat,
        "help": "date of the rating sheet or the valuation",
    },
    "csv_path": {"help": "a CSV file, or a folder of them"},
    "table": {"choices": [spec.name for spec in TABLES]},
    "date_column": {"help": "header of the column that holds the table's date"},
    "from_start": {
        "action": "store_true",
        "help": "run all stages instead of resuming",
    },
    "statement": {"help": "a Spark SQL query"},
    "risk_free_rate": {"type": float, "help": "annual rate, as a fraction"},
    "market_index": {"help": "index for tracking error and the leaders' chart"},
    "regression_index": {"help": "index for alpha and beta"},
    "target": {
        "type": int,
        "help": "code of the one fund to find peers for; otherwise all",
    },
    "count": {"type": int, "help": "peers per fund"},
    "peer_column": {"help": "column of the fund master that peers share"},
    "job": {"choices": list(STREAM_JOBS)},
    "interval": {
        "help": "time between batches, such as '1 minute'; otherwise catch up and end"
    },
    "files_per_batch": {"type": int, "help": "most files to take in one batch"},
    "query": {
        "choices": sorted(all_queries()),
        "metavar": "query",
        "help": "one of %(choices)s",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, show or save its result, and return the process exit code."""
    options = vars(build_parser().parse_args(argv))
    job, spark_conf, output_path, num_rows = (
        options.pop(name) for name in ("run", "conf", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fundlens").setLevel(logging.INFO)
    try:
        result = job(build_session(dict(spark_conf)), **options)
    except FundlensError as error:
        print(f"fundlens: {error}", file=sys.stderr)
        return 1
    if not output_path:
        result.show(num_rows, truncate=False)
    elif output_path.endswith(".csv"):
        csv_writer(result).save(output_path)
    else:
        result.write.parquet(output_path)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, mapping required job parameters to positionals and the rest to options."""
    parser = argparse.ArgumentParser(
        prog="fundlens", description="Mutual-fund data jobs on Spark"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(run=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        subparser.add_argument(
            "--save", help="new folder for the result: Parquet, or CSV if *.csv"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            type=_parse_setting,
            default=[],
            help="Spark setting, name=value",
        )
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, not {text}")
    return name, value


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    kwargs = dict(ARGUMENTS[parameter.name])
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
        return
    if parameter.default:
        kwargs["help"] += " (default: %(default)s)"
    flag = "--" + parameter.name.replace("_", "-")
    parser.add_argument(flag, default=parameter.default, **kwargs)
