"""Schema definitions for all input datasets."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple


class Bucketing(NamedTuple):
    """Maps each range of ``width`` consecutive values of an integer ``column`` to one bucket."""

    column: str
    width: int


@dataclass(frozen=True)
class Layout:
    """A dataset's name and schema, as a mapping of column names to SQL types.

    ``key`` lists the expected unique key columns, and ``required`` the columns that must be present.
    If the source has no ``generated_id`` column, it is filled with generated row IDs.

    For stored tables, ``bucketed_by`` sets the column that changes are joined on, so a small change
    scans few partitions. ``sorted_by`` sorts files by the columns that queries commonly filter on,
    which lets Parquet skip most pages.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    generated_id: str | None = None
    bucketed_by: Bucketing | None = None
    sorted_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark's readers."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def requiring(self, *columns: str) -> "Layout":
        """Return a copy of this layout with additional required columns."""
        return replace(self, required=(*self.required, *columns))


FUND_MASTER = Layout(
    "fund_master",
    {
        "amfi_code": "bigint",
        "fund_house": "string",
        "scheme_name": "string",
        "category": "string",
        "sub_category": "string",
        "plan": "string",
        "launch_date": "date",
        "benchmark": "string",
        "expense_ratio_pct": "double",
        "exit_load_pct": "double",
        "min_sip_amount": "bigint",
        "min_lumpsum_amount": "bigint",
        "fund_manager": "string",
        "risk_category": "string",
        "sebi_category_code": "string",
    },
    key=("amfi_code",),
    required=("amfi_code", "fund_house", "scheme_name"),
)

NAV_HISTORY = Layout(
    "nav_history",
    {"amfi_code": "bigint", "date": "date", "nav": "double", "fetched_at": "timestamp"},
    key=("amfi_code", "date"),
    required=("amfi_code", "date", "nav"),
)

AUM_BY_FUND_HOUSE = Layout(
    "aum_by_fund_house",
    {
        "date": "date",
        "fund_house": "string",
        "aum_lakh_crore": "double",
        "aum_crore": "bigint",
        "num_schemes": "int",
    },
    key=("date", "fund_house"),
    required=("date", "fund_house", "aum_crore"),
)

MONTHLY_SIP_INFLOWS = Layout(
    "monthly_sip_inflows",
    {
        "month": "string",
        "sip_inflow_crore": "bigint",
        "active_sip_accounts_crore": "double",
        "new_sip_accounts_lakh": "double",
        "sip_aum_lakh_crore": "double",
        "yoy_growth_pct": "double",
    },
    key=("month",),
    required=("month", "sip_inflow_crore"),
)

CATEGORY_INFLOWS = Layout(
    "category_inflows",
    {"month": "string", "category": "string", "net_inflow_crore": "double"},
    required=("month", "category", "net_inflow_crore"),
)

INDUSTRY_FOLIO_COUNT = Layout(
    "industry_folio_count",
    {
        "month": "string",
        "total_folios_crore": "double",
        "equity_folios_crore": "double",
        "debt_folios_crore": "double",
        "hybrid_folios_crore": "double",
        "others_folios_crore": "double",
    },
    key=("month",),
    required=("month", "total_folios_crore"),
)

SCHEME_PERFORMANCE = Layout(
    "scheme_performance",
    {
        "amfi_code": "bigint",
        "scheme_name": "string",
        "fund_house": "string",
        "category": "string",
        "plan": "string",
        "return_1yr_pct": "string",
        "return_3yr_pct": "string",
        "return_5yr_pct": "string",
        "benchmark_3yr_pct": "double",
        "alpha": "double",
        "beta": "double",
        "sharpe_ratio": "double",
        "sortino_ratio": "double",
        "std_dev_ann_pct": "double",
        "max_drawdown_pct": "double",
        "aum_crore": "bigint",
        "expense_ratio_pct": "double",
        "morningstar_rating": "int",
        "risk_grade": "string",
    },
    key=("amfi_code",),
    required=("amfi_code",),
)

INVESTOR_TRANSACTIONS = Layout(
    "investor_transactions",
    {
        "transaction_id": "bigint",
        "investor_id": "bigint",
        "amfi_code": "bigint",
        "transaction_date": "string",
        "transaction_type": "string",
        "amount_inr": "double",
        "units": "double",
        "state": "string",
        "age_group": "string",
        "kyc_status": "string",
        "received_at": "timestamp",
    },
    key=("transaction_id",),
    required=("transaction_date", "transaction_type", "amount_inr"),
    generated_id="transaction_id",
)

PORTFOLIO_HOLDINGS = Layout(
    "portfolio_holdings",
    {
        "amfi_code": "bigint",
        "stock_symbol": "string",
        "stock_name": "string",
        "sector": "string",
        "weight_pct": "double",
        "market_value_cr": "double",
        "current_price_inr": "double",
        "portfolio_date": "date",
    },
    key=("amfi_code", "portfolio_date", "stock_symbol"),
    required=("amfi_code", "stock_symbol", "weight_pct", "portfolio_date"),
)

BENCHMARK_INDICES = Layout(
    "benchmark_indices",
    {"date": "date", "index_name": "string", "close_value": "double"},
    key=("date", "index_name"),
    required=("date", "index_name", "close_value"),
)

NAV_PAYLOADS = Layout(
    "nav_payloads",
    {
        "fetch_id": "bigint",
        "scheme_code": "bigint",
        "label": "string",
        "fetched_at": "timestamp",
        "status_code": "int",
        "payload": "string",
    },
    key=("fetch_id",),
    required=("fetch_id", "scheme_code", "fetched_at", "status_code", "payload"),
)

TRANSACTION_FILES = Layout(
    "transaction_files",
    {
        "file_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp",
        "content": "string",
    },
    key=("file_id",),
    required=("file_id", "file_name", "received_at", "content"),
)

# Investor location data. Only the regional analysis needs these two datasets.
INVESTOR_ADDRESSES = Layout(
    "investor_addresses",
    {
        "address_id": "bigint",
        "investor_id": "bigint",
        "city_id": "bigint",
        "valid_from": "date",
    },
    key=("address_id",),
    required=("address_id", "investor_id", "city_id", "valid_from"),
)

CITIES = Layout(
    "cities",
    {"city_id": "bigint", "city": "string", "state": "string", "city_tier": "string"},
    key=("city_id",),
    required=("city_id", "city_tier"),
)

# Tabular datasets in the raw folder. Payloads and distributor files hold whole documents instead.
FLAT_DATASETS = (
    FUND_MASTER,
    NAV_HISTORY,
    AUM_BY_FUND_HOUSE,
    MONTHLY_SIP_INFLOWS,
    CATEGORY_INFLOWS,
    INDUSTRY_FOLIO_COUNT,
    SCHEME_PERFORMANCE,
    INVESTOR_TRANSACTIONS,
    PORTFOLIO_HOLDINGS,
    BENCHMARK_INDICES,
)
ALL_DATASETS = (*FLAT_DATASETS, NAV_PAYLOADS, TRANSACTION_FILES)
ADDRESS_DATASETS = (INVESTOR_ADDRESSES, CITIES)
