"""Tests for the built-in queries against their reference SQL statements."""

from pathlib import Path

import pytest

from fundlens.queries.catalog import all_queries
from fundlens.queries.sql import build_statement

QUERIES = all_queries()

# Not expressible in SQL. These are tested against brute force, error bounds or held-out data.
QUERIES_WITHOUT_SQL = {
    "approx_category_var",
    "approx_sip_ticket_quartiles",
    "findings_report",
    "fund_risk_clusters",
    "investor_xirr",
    "profile_raw_datasets",
    "risk_findings",
}


def test_every_query_is_documented():
    guide = (Path(__file__).parents[1] / "docs/queries.md").read_text(encoding="utf-8")
    for name, query in QUERIES.items():
        assert f"| `{name}` | {query.__doc__} |" in guide
