"""Schemas and constraints for the six warehouse tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from fundlens.functions.vocabulary import KYC_STATUSES, TRANSACTION_TYPES
from fundlens.sources import schemas
from fundlens.sources.schemas import Bucketing, Layout

# A surrogate key is the fund code followed by an eight-digit date (yyyyMMdd).
IDS_PER_FUND = 10**8


@dataclass(frozen=True)
class TableSpec(Layout):
    """A warehouse table definition with primary key ``key`` and non-null ``required`` columns.

    ``source`` is the raw input dataset, or ``None`` for the date dimension. ``domains`` maps
    columns to their allowed values. ``foreign_keys`` maps columns to the dimensions they
    reference; foreign keys are checked in reports but not enforced.
    """

    source: Layout | None = None
    domains: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    foreign_keys: Mapping[str, "TableSpec"] = field(default_factory=dict)


DIM_FUND = TableSpec(
    "dim_fund",
    {
        "amfi_code": "bigint",
        "fund_house": "string",
        "scheme_name": "string",
        "category": "string",
        "sub_category": "string",
        "risk_grade": "string",
        "plan": "string",
    },
    key=("amfi_code",),
    required=("fund_house", "scheme_name"),
    source=schemas.FUND_MASTER,
)

DIM_DATE = TableSpec(
    "dim_date",
    {
        "date_key": "date",
        "year": "int",
        "month": "int",
        "month_name": "string",
        "quarter": "int",
        "day_of_week": "string",
    },
    key=("date_key",),
)

FACT_NAV = TableSpec(
    "fact_nav",
    {"nav_id": "bigint", "amfi_code": "bigint", "date_key": "date", "nav": "double"},
    key=("nav_id",),
    required=("nav",),
    source=schemas.NAV_HISTORY,
    bucketed_by=Bucketing("nav_id", 1024 * IDS_PER_FUND),
    sorted_by=("amfi_code", "date_key"),
    foreign_keys={"amfi_code": DIM_FUND, "date_key": DIM_DATE},
)

FACT_TRANSACTIONS = TableSpec(
    "fact_transactions",
    {
        "transaction_id": "bigint",
        "investor_id": "bigint",
        "amfi_code": "bigint",
        "transaction_date": "date",
        "transaction_type": "string",
        "amount": "double",
        "units": "double",
        "state": "string",
        "kyc_status": "string",
    },
    key=("transaction_id",),
    required=("amount",),
    source=schemas.INVESTOR_TRANSACTIONS,
    bucketed_by=Bucketing("transaction_id", 1 << 20),
    sorted_by=("transaction_date",),
    domains={"transaction_type": TRANSACTION_TYPES, "kyc_status": KYC_STATUSES},
    foreign_keys={"amfi_code": DIM_FUND, "transaction_date": DIM_DATE},
)

FACT_PERFORMANCE = TableSpec(
    "fact_performance",
    {
        "performance_id": "bigint",
        "amfi_code": "bigint",
        "return_1y": "double",
        "return_3y": "double",
        "return_5y": "double",
        "expense_ratio": "double",
        "expense_ratio_anomaly": "int",
    },
    key=("performance_id",),
    source=schemas.SCHEME_PERFORMANCE,
    foreign_keys={"amfi_code": DIM_FUND},
)

FACT_AUM = TableSpec(
    "fact_aum",
    {
        "aum_id": "bigint",
        "amfi_code": "bigint",
        "date_key": "date",
        "aum_amount": "double",
    },
    key=("aum_id",),
    required=("aum_amount",),
    source=schemas.SCHEME_PERFORMANCE,
    foreign_keys={"amfi_code": DIM_FUND, "date_key": DIM_DATE},
)

DIMENSIONS = (DIM_DATE, DIM_FUND)
FACTS = (FACT_NAV, FACT_TRANSACTIONS, FACT_PERFORMANCE, FACT_AUM)
TABLES = DIMENSIONS + FACTS
