"""Market conventions shared by the analyses."""

from datetime import date
from typing import NamedTuple

TRADING_DAYS_PER_YEAR = 252
CALENDAR_DAYS_PER_YEAR = 365.25

# Annual risk-free rate, as a fraction.
RISK_FREE_RATE = 0.065

# Tail probability for 95% value at risk (VaR).
TAIL_FRACTION = 0.05

# Equity and government-bond benchmark indices used for every fund.
MARKET_INDEX = "NIFTY50"
GILT_INDEX = "CRISIL_GILT"

# Default as-of date for position valuations and rating sheets.
VALUATION_DATE = date(2025, 12, 31)


class MarketPhase(NamedTuple):
    """A named market period with inclusive start and end dates."""

    name: str
    start: date
    end: date


BULL_RUN = MarketPhase("2023 Bull Run", date(2023, 1, 1), date(2023, 12, 31))
CORRECTION = MarketPhase("2024 Correction", date(2024, 3, 1), date(2024, 6, 30))
MARKET_PHASES = (BULL_RUN, CORRECTION)
