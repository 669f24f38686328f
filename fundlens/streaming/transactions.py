"""Streaming jobs for raw transactions: ingestion, daily flows and SIP continuity."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from fundlens.analytics import flows, investors
from fundlens.cleaning.funds import get_fund_attributes
from fundlens.cleaning.transactions import select_cleaned_columns, clean_transactions
from fundlens.functions.numbers import is_positive
from fundlens.functions.vocabulary import KYC_FAILED
from fundlens.runtime import run_concurrently
from fundlens.sources.schemas import INVESTOR_TRANSACTIONS, Bucketing, Layout
from fundlens.streaming.deduplication import deduplicate_stream
from fundlens.streaming.runner import MicroBatch, start_job

TRANSACTIONS = Layout(
    "transactions",
    {
        "transaction_id": "bigint",
        "investor_id": "bigint",
        "amfi_code": "bigint",
        "transaction_date": "date",
        "transaction_type": "string",
        "amount": "double",
        "kyc_status": "string",
        "risk_grade": "string",
    },
    key=("transaction_id",),
)
QUARANTINED_TRANSACTIONS = Layout(
    "quarantined_transactions", INVESTOR_TRANSACTIONS.columns
)
KYC_ALERTS = Layout("kyc_alerts", TRANSACTIONS.columns)

DAILY_FLOWS = Layout(
    "daily_fund_flows",
    {
        "amfi_code": "bigint",
        "transaction_date": "date",
        "transaction_count": "bigint",
        "purchases": "double",
        "redemptions": "double",
        "late_count": "bigint",
    },
    key=("amfi_code", "transaction_date"),
)

SIP_STATUS = Layout(
    "sip_status",
    {
        "investor_id": "bigint",
        "sip_count": "bigint",
        "last_sip_date": "date",
        "gap_days": "double",
        "status": "string",
    },
    key=("investor_id",),
    bucketed_by=Bucketing("investor_id", 1 << 16),
)
RENEWAL_ALERTS = Layout("renewal_alerts", {**SIP_STATUS.columns, "batch": "bigint"})


def load_transactions(
    arrivals: DataFrame, master: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated, cleaned rows with their fund's risk grade to ``transactions``.

    Rows without a positive amount are written unchanged to ``quarantined_transactions``. Every
    loaded transaction with a failed KYC check is also written to ``kyc_alerts``.
    """
    risk_grades = get_fund_attributes(master, "risk_category").toDF(
        "amfi_code", "risk_grade"
    )

    def write_batch(batch: MicroBatch) -> None:
        enriched = clean_transactions(batch.rows).join(risk_grades, "amfi_code", "left")
        quarantined = batch.rows.filter(
            ~coalesce(is_positive("amount_inr"), lit(False))
        )
        kyc_failures = enriched.filter(col("kyc_status") == KYC_FAILED)
        outputs = [
            (TRANSACTIONS, enriched),
            (KYC_ALERTS, kyc_failures),
            (QUARANTINED_TRANSACTIONS, quarantined),
        ]
        writes = {
            layout.name: partial(batch.append, layout, df) for layout, df in outputs
        }
        run_concurrently(batch.rows.sparkSession, writes)

    return start_job(
        deduplicate_stream(arrivals, "transaction_id"), folder, write_batch, interval
    )


def track_daily_flows(
    arrivals: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert totals into ``daily_fund_flows``; late rows count towards their transaction date."""
    cleaned = select_cleaned_columns(arrivals, *flows.FLOW_COLUMNS, "received_at")
    transactions = deduplicate_stream(cleaned, "transaction_id")

    def write_batch(batch: MicroBatch) -> None:
        batch.upsert(DAILY_FLOWS, batch.rows)

    return start_job(
        flows.daily_fund_flows(transactions), folder, write_batch, interval
    )


def track_sip_continuity(
    arrivals: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert ``sip_status`` and append newly at-risk investors to ``renewal_alerts``.

    A late payment can clear the at-risk status. Investors who remain at risk trigger no new alert.
    """
    sips = investors.get_valid_sips(
        select_cleaned_columns(arrivals, *investors.SIP_COLUMNS)
    )
    transactions = deduplicate_stream(sips, "transaction_id")

    def write_batch(batch: MicroBatch) -> None:
        # Write alerts before the upsert, while the table still holds the previous statuses.
        at_risk = investors.at_risk_investors(batch.rows)
        already_at_risk = investors.at_risk_investors(
            batch.read_near(SIP_STATUS, at_risk)
        )
        alerts = at_risk.join(already_at_risk, "investor_id", "left_anti")
        batch.append(RENEWAL_ALERTS, alerts.withColumn("batch", lit(batch.number)))
        batch.upsert(SIP_STATUS, batch.rows)

    return start_job(
        investors.compute_sip_status(transactions), folder, write_batch, interval
    )
