"""Ten market findings on prices, assets, inflows, investors, regions, accounts and sectors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    lower,
    max_by,
    min_by,
    sort_array,
    struct,
    try_divide,
    when,
)

from fundlens.analytics.exploration import MONTH_COLUMNS
from fundlens.analytics.findings import (
    Finding,
    get_top_rows,
    percent_of_total,
    format_finding,
)
from fundlens.conventions import BULL_RUN, CORRECTION, MarketPhase
from fundlens.functions.finance import relative_change
from fundlens.functions.numbers import is_finite
from fundlens.functions.text import strip

TOP_STATE_COUNT = 3


def _report_market_breadth(nav_trend: DataFrame) -> DataFrame:
    def compute_phase_return(phase: MarketPhase) -> Column:
        phase_date = when(col("period") == phase.name, col("date"))
        return relative_change(max_by("nav", phase_date), min_by("nav", phase_date))

    phase_returns = nav_trend.groupBy("amfi_code").agg(
        compute_phase_return(BULL_RUN).alias("boom"),
        compute_phase_return(CORRECTION).alias("bust"),
    )
    counts = phase_returns.agg(
        count_if(col("boom") > 0).alias("rose"),
        count("boom").alias("in_boom"),
        count_if(col("bust") < 0).alias("fell"),
        count("bust").alias("in_bust"),
    )
    return format_finding(
        counts,
        lit(BULL_RUN.name),
        100 * try_divide("rose", "in_boom"),
        f"%,d of %,d funds rose during the {BULL_RUN.name},"
        f" and %,d of %,d fell during the {CORRECTION.name}.",
        counts.columns,
    )


def _report_largest_fund_house(aum_by_year: DataFrame) -> DataFrame:
    valid_aum = aum_by_year.dropna()
    latest_aum = valid_aum.filter(col("year") == valid_aum.agg(F.max("year")).scalar())
    return format_finding(
        get_top_rows(latest_aum, "avg_aum", "fund_house"),
        "fund_house",
        "avg_aum",
        "%s managed the most assets in %d: %,.0f crore on average, or %.1f%% of the market.",
        ["fund_house", "year", "avg_aum", "percent"],
    )


def _report_peak_sip_inflow(sip_inflow_trend: DataFrame) -> DataFrame:
    inflow = col("sip_inflow_crore")
    inflow_summary = sip_inflow_trend.dropna().agg(
        F.max(inflow).alias("peak"),
        F.max(struct(inflow, "month"))["month"].alias("peak_month"),
        min_by(inflow, "month").alias("first"),
        F.min("month").alias("first_month"),
    )
    return format_finding(
        inflow_summary,
        "peak_month",
        "peak",
        "Monthly SIP inflows peaked at %,d crore in %s; they were %,d crore in %s.",
        inflow_summary.columns,
    )


def _report_top_inflow_category(category_inflow_matrix: DataFrame) -> DataFrame:
    monthly_inflows = category_inflow_matrix.unpivot(
        "category", list(MONTH_COLUMNS), "month", "inflow"
    )
    totals = monthly_inflows.groupBy("category").agg(F.sum("inflow").alias("inflow"))
    return format_finding(
        get_top_rows(totals, "inflow", "category"),
        "category",
        "inflow",
        "%s funds drew the largest net inflow, %,.0f crore in all.",
        ["category", "inflow"],
    )


def _report_most_active_age_group(age_group_share: DataFrame) -> DataFrame:
    return format_finding(
        get_top_rows(age_group_share, "transaction_count", "age_group"),
        "age_group",
        "share_pct",
        "Investors aged %s are the most active, with %.1f%% of all transactions.",
        ["age_group", "share_pct"],
    )


def _report_highest_median_sip(sip_ticket_distribution: DataFrame) -> DataFrame:
    return format_finding(
        get_top_rows(sip_ticket_distribution, "median", "age_group"),
        "age_group",
        "median",
        "Investors aged %s pay the largest SIPs: the median is %,.0f rupees,"
        " and half lie between %,.0f and %,.0f.",
        ["age_group", "median", "q1", "q3"],
    )


def _report_top_states(capital_by_state: DataFrame) -> DataFrame:
    top_states = get_top_rows(
        _merge_state_name_variants(capital_by_state), "amount", "state", TOP_STATE_COUNT
    )
    sorted_states = sort_array(collect_list(struct(-col("amount"), "state")))["state"]
    summary = top_states.agg(
        array_join(sorted_states, "; ").alias("states"),
        F.sum("percent").alias("percent"),
    )
    return format_finding(
        summary,
        "states",
        "percent",
        "The leading states (%s) bring %.1f%% of all capital.",
        summary.columns,
    )


def _report_below_mean_states(capital_by_state: DataFrame) -> DataFrame:
    states = _merge_state_name_variants(capital_by_state)
    below_mean_states = states.filter(
        col("amount") < states.agg(avg("amount")).scalar()
    )
    summary = below_mean_states.agg(
        count("*").alias("states"), F.sum("amount").alias("amount")
    )
    return format_finding(
        summary.withColumn("percent", percent_of_total(states, "amount")),
        lit("States below the mean"),
        "percent",
        "The %,d states with less capital than the mean state together bring %.1f%% of it.",
        ["states", "percent"],
    )


def _report_folio_growth(folio_trend: DataFrame) -> DataFrame:
    endpoints = folio_trend.filter(is_finite("total_folios_crore")).agg(
        min_by("total_folios_crore", "month").alias("first"),
        F.min("month").alias("first_month"),
        max_by("total_folios_crore", "month").alias("last"),
        F.max("month").alias("last_month"),
    )
    folio_growth = endpoints.withColumn(
        "growth", 100 * relative_change("last", "first")
    )
    return format_finding(
        folio_growth,
        "last_month",
        "growth",
        "Investor accounts went from %.2f crore in %s to %.2f crore in %s (%+.1f%%).",
        folio_growth.columns,
    )


def _report_largest_sector(sector_allocation: DataFrame) -> DataFrame:
    latest_top_sector = (
        sector_allocation.dropna()
        .orderBy(desc("portfolio_date"), desc("share"), "sector")
        .limit(1)
        .withColumn("percent", 100 * col("share"))
    )
    return format_finding(
        latest_top_sector,
        "sector",
        "percent",
        "%s is the largest sector in the portfolios of %s, with %.1f%% of all weight.",
        ["sector", col("portfolio_date").cast("string"), "percent"],
    )


def _merge_state_name_variants(capital_by_state: DataFrame) -> DataFrame:
    """Sum amounts per non-blank state name, ignoring case and surrounding whitespace.

    Each state keeps the spelling with the largest amount.
    """
    state_name = strip("state")
    return (
        capital_by_state.filter(state_name != "")
        .groupBy(lower(state_name).alias("folded"))
        .agg(
            max_by(state_name, "amount").alias("state"), F.sum("amount").alias("amount")
        )
    )


MARKET_FINDINGS = (
    Finding(
        "How widely prices moved together",
        "nav_trend",
        "% of funds",
        _report_market_breadth,
    ),
    Finding(
        "The largest fund house", "aum_by_year", "crore", _report_largest_fund_house
    ),
    Finding(
        "The peak of SIP inflows", "sip_inflow_trend", "crore", _report_peak_sip_inflow
    ),
    Finding(
        "Where new money went",
        "category_inflow_matrix",
        "crore",
        _report_top_inflow_category,
    ),
    Finding(
        "The busiest age group",
        "age_group_share",
        "% of transactions",
        _report_most_active_age_group,
    ),
    Finding(
        "Who pays the largest SIPs",
        "sip_ticket_distribution",
        "rupees",
        _report_highest_median_sip,
    ),
    Finding(
        "Regional concentration", "capital_by_state", "% of capital", _report_top_states
    ),
    Finding(
        "Reach into smaller markets",
        "capital_by_state",
        "% of capital",
        _report_below_mean_states,
    ),
    Finding(
        "Growth in investor accounts", "folio_trend", "% growth", _report_folio_growth
    ),
    Finding(
        "The largest sector", "sector_allocation", "% of weight", _report_largest_sector
    ),
)
