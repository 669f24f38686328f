"""Tests for streaming jobs restarted between batches and after mid-batch failures.

All payloads are synthetic test data.
"""

import json

import pytest
from pyspark.errors import StreamingQueryException

from fundlens.sources import storage
from fundlens.sources.schemas import FUND_MASTER
from fundlens.sources.tables import Table
from fundlens.streaming import prices, transactions
from fundlens.streaming.jobs import STREAM_JOBS, run_stream
from tests.support import (
    approx_rows,
    day,
    timestamp_at,
    raw_transaction,
    collect_tuples,
    write_dataset,
)


class StreamingJobHarness:
    """Writes input batches to the landing folder and restarts the job for each one."""

    def __init__(self, spark, base_dir, job):
        self.spark = spark
        self.folder = base_dir
        self.job = job
        self.deliveries = 0

    def deliver(self, rows, crash_after: str | None = None) -> list[tuple]:
        """Process a batch and return the rows of the job's main output table.

        If `crash_after` names a table, fail the job right after it commits to that table,
        then restart it.
        """
        self.deliveries += 1
        landing_dir = self.folder / "landing" / str(self.deliveries)
        write_dataset(landing_dir, STREAM_JOBS[self.job].source, rows)
        if crash_after:
            self._run_until_written(crash_after)
        return collect_tuples(self._run())

    def table(self, layout):
        return Table(self.spark, self.folder / "job", layout).read()

    def _run(self):
        paths = (self.folder / "landing", self.folder / "job", self.folder)
        return run_stream(self.spark, self.job, *paths)

    def _run_until_written(self, table_name: str):
        original_create_marker = storage.create_marker

        def create_marker_then_fail(spark, marker_path):
            original_create_marker(spark, marker_path)
            if f"/{table_name}/" in marker_path:
                raise InterruptedError

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(storage, "create_marker", create_marker_then_fail)
            self._run()


def test_transactions_are_stored_or_quarantined_exactly_once(spark, tmp_path):
    write_dataset(
        tmp_path, FUND_MASTER, [{"amfi_code": 1, "risk_category": "High"}] * 2
    )
    harness = StreamingJobHarness(spark, tmp_path, "transactions")
    first_batch = [
        raw_transaction(1, kyc_status=" no"),
        raw_transaction(2, amount_inr=None),
    ]
    harness.deliver(first_batch * 2)
    second_batch = [
        raw_transaction(3, amfi_code=9, transaction_date="n/a", kyc_status="No")
    ]

    assert harness.deliver(first_batch + second_batch, crash_after="transactions") == [
        (1, 1, 1, day(0), "SIP", 100.0, "No", "High"),
        (3, 1, 9, None, "SIP", 100.0, "No", None),
    ]
    assert collect_tuples(harness.table(transactions.KYC_ALERTS), "transaction_id") == [
        (1,),
        (3,),
    ]
    assert collect_tuples(
        harness.table(transactions.QUARANTINED_TRANSACTIONS), "transaction_id"
    ) == [(2,)]


def test_late_rows_update_daily_flows_after_far_future_date(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "daily-flows")
    harness.deliver(
        [raw_transaction(1), raw_transaction(2, transaction_date=day(3000))]
    )
    late_row = raw_transaction(
        3, transaction_type="sell", amount_inr=30.0, received_at=timestamp_at(24)
    )
    assert harness.deliver(
        [raw_transaction(1), late_row], crash_after="daily_fund_flows"
    ) == [
        (1, day(0), 2, 100.0, 30.0, 1),
        (1, day(3000), 1, 100.0, 0.0, 0),
    ]
    assert harness.deliver([late_row, raw_transaction(4)])[0] == (
        1,
        day(0),
        3,
        200.0,
        30.0,
        1,
    )


def test_at_risk_transition_alerts_once_and_late_payments_restore_active_status(
    spark, tmp_path
):
    def make_payments(*day_offsets):
        return [
            raw_transaction(offset, transaction_date=day(offset))
            for offset in day_offsets
        ]

    harness = StreamingJobHarness(spark, tmp_path, "sip-continuity")
    assert harness.deliver(make_payments(0, 40, 80, 120, 160)) == [
        (1, 5, day(160), None, "New")
    ]
    at_risk_rows = harness.deliver(
        make_payments(160, 200), crash_after="renewal_alerts"
    )
    assert at_risk_rows == [(1, 6, day(200), 40.0, "At-Risk")]
    assert harness.deliver(make_payments(240)) == [(1, 7, day(240), 40.0, "At-Risk")]
    assert harness.deliver(make_payments(20, 60)) == [(1, 9, day(240), 30.0, "Active")]
    assert collect_tuples(
        harness.table(transactions.RENEWAL_ALERTS), "investor_id", "sip_count"
    ) == [(1, 6)]


def test_out_of_order_fetch_is_counted_without_updating_price(spark, tmp_path):
    def make_fetch(fetch_id, amfi_code, hour, *nav_entries, status=200):
        payload = json.dumps(
            {"data": [{"date": date_str, "nav": nav} for date_str, nav in nav_entries]}
        )
        return fetch_id, amfi_code, "label", timestamp_at(hour), status, payload

    harness = StreamingJobHarness(spark, tmp_path, "current-prices")
    nav_entries = [
        ("2-1-2024", "10"),
        ("2024-01-02", "11"),
        ("3-1-2024", "N.A."),
        ("soon", "12"),
    ]
    harness.deliver(
        [
            make_fetch(1, 1, 5, *nav_entries),
            make_fetch(2, 2, 5, *nav_entries),
            make_fetch(3, 3, 5, status=503),
        ]
    )
    second_batch = [
        make_fetch(4, 1, 1, ("9-1-2024", "99")),
        make_fetch(5, 1, 9),
        make_fetch(6, 2, 9, ("soon", "1")),
    ]
    assert harness.deliver(second_batch, crash_after="current_prices") == [
        (1, 3, 1, timestamp_at(5), 1, day(1), 11.0),
        (2, 2, 0, timestamp_at(9), 6, None, None),
        (3, 1, 1, None, None, None, None),
    ]
    unusable_df = harness.table(prices.UNUSABLE_FETCHES)
    assert collect_tuples(unusable_df, "fetch_id", "reason") == [
        (3, "http_error"),
        (5, "no_prices"),
    ]


def test_drawdowns_are_recomputed_when_peak_is_restated(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "drawdowns")
    navs = [80, 200, 100]
    harness.deliver(
        [
            (amfi_code, day(n), nav, timestamp_at(1))
            for amfi_code in (1, 2)
            for n, nav in enumerate(navs)
        ]
    )

    second_batch = [
        (1, day(1), 125, timestamp_at(2)),
        (1, day(2), 5, timestamp_at(0)),
        (2, day(3), 150, timestamp_at(2)),
    ]
    assert harness.deliver(second_batch, crash_after="price_log") == approx_rows(
        [(1, day(2), 100, 125, -0.2, -0.2), (2, day(3), 150, 200, -0.25, -0.5)]
    )
    third_batch = [
        (1, day(5), 50, timestamp_at(3)),
        (2, day(-1), 400, timestamp_at(3)),
        (2, day(9), -1, timestamp_at(3)),
    ]
    assert harness.deliver(third_batch) == approx_rows(
        [(1, day(5), 50, 125, -0.6, -0.6), (2, day(3), 150, 400, -0.625, -0.8)]
    )


def test_late_price_prunes_unaffected_price_log_buckets(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "drawdowns")
    harness.deliver(
        [(amfi_code, day(1), 100, timestamp_at(1)) for amfi_code in (1, 700)]
    )
    [other_bucket_file] = tmp_path.glob("job/price_log/*/_bucket=5/*.parquet")
    # Corrupt the file so that any attempt to read it fails.
    other_bucket_file.write_bytes(b"unreadable")
    assert harness.deliver(
        [(1, day(0), 200, timestamp_at(2)), (700, day(2), 90, timestamp_at(2))]
    ) == approx_rows(
        [(1, day(1), 100, 200, -0.5, -0.5), (700, day(2), 90, 100, -0.1, -0.1)]
    )
