"""Canonical values for transaction types and know-your-customer (KYC) statuses."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from fundlens.functions import ColumnOrName
from fundlens.functions.text import normalise_keyword, lookup, strip

SIP, LUMPSUM, REDEMPTION = TRANSACTION_TYPES = ("SIP", "Lumpsum", "Redemption")
KYC_PASSED, KYC_FAILED, KYC_PENDING = KYC_STATUSES = ("Yes", "No", "Pending")

# Mappings from lowercase source values to canonical values.
TYPE_NAMES = {"sip": SIP, "lumpsum": LUMPSUM, "redemption": REDEMPTION}
TYPE_SYNONYMS = {"systematic": SIP, "one-time": LUMPSUM, "sell": REDEMPTION}
KYC_NAMES = {
    "verified": KYC_PASSED,
    "yes": KYC_PASSED,
    "no": KYC_FAILED,
    "pending": KYC_PENDING,
}


def standard_type(text: ColumnOrName) -> Column:
    """Map a transaction type name or synonym to its canonical value, defaulting to ``LUMPSUM``."""
    return coalesce(
        lookup(normalise_keyword(text), TYPE_NAMES | TYPE_SYNONYMS), lit(LUMPSUM)
    )


def respelled_type(text: ColumnOrName) -> Column:
    """Normalise known type names. Other values are only trimmed, so validation can flag them."""
    return coalesce(lookup(normalise_keyword(text), TYPE_NAMES), strip(text))


def standard_kyc(text: ColumnOrName) -> Column:
    """Map a KYC status to its canonical value, defaulting to ``KYC_PENDING``."""
    return coalesce(lookup(normalise_keyword(text), KYC_NAMES), lit(KYC_PENDING))


def is_sip() -> Column:
    """Check whether a cleaned transaction is a systematic investment plan (SIP) instalment."""
    return col("transaction_type") == SIP


def is_redemption() -> Column:
    """Check whether a cleaned transaction is a redemption; all other types are purchases."""
    return col("transaction_type") == REDEMPTION
