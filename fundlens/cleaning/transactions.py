"""Standardisation and deduplication of raw purchase and redemption transactions."""

from pyspark.sql import DataFrame

from fundlens.functions.dates import parse_date
from fundlens.functions.numbers import is_positive
from fundlens.functions.vocabulary import standard_kyc, standard_type
from fundlens.operators.conform import add_pushdown_barrier, rename_aliases

_COLUMN_RULES = {
    "transaction_date": parse_date,
    "transaction_type": standard_type,
    "kyc_status": standard_kyc,
}


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Standardise date, type and KYC status, and drop rows without a positive ``amount``.

    Rows with an unparseable date are kept with a null date. Duplicates are also kept, so cleaning
    needs no shuffle and works on streaming DataFrames.
    """
    valid_transactions = rename_aliases(raw, ["amount"]).filter(is_positive("amount"))
    return valid_transactions.withColumns(
        {
            name: rule(name)
            for name, rule in _COLUMN_RULES.items()
            if name in raw.columns
        }
    )


def select_cleaned_columns(raw: DataFrame, *columns: str) -> DataFrame:
    """Clean transactions and select ``transaction_id`` and ``columns``, keeping duplicates."""
    df = clean_transactions(raw).select("transaction_id", *columns)
    return (
        add_pushdown_barrier(df, "transaction_date")
        if "transaction_date" in columns
        else df
    )


def deduplicate_transactions(raw: DataFrame, *columns: str) -> DataFrame:
    """Return distinct cleaned transactions with ``transaction_id`` and the given columns.

    Rows that share an ID are exact duplicates. Deduplication is the only large shuffle in most
    analyses, so callers list the columns they need and the rest are neither read nor shuffled.
    """
    return select_cleaned_columns(raw, *columns).distinct()
