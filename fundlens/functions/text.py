"""Trimming, case folding and dictionary lookup."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import btrim, create_map, lit, lower, nullif, try_element_at

from fundlens.functions import ColumnOrName

WHITE_SPACE = " \t\r\n"


def strip(text: ColumnOrName) -> Column:
    """Trim spaces, tabs and line breaks from both ends. Spark's ``trim`` only removes spaces."""
    return btrim(text, lit(WHITE_SPACE))


def normalise_keyword(text: ColumnOrName) -> Column:
    """Trim and lowercase text for vocabulary lookups."""
    return lower(strip(text))


def strip_to_null(text: ColumnOrName) -> Column:
    """Trim whitespace and convert empty strings to null."""
    return nullif(strip(text), lit(""))


def lookup(key: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing."""
    entries = [lit(part) for entry in mapping.items() for part in entry]
    return try_element_at(create_map(*entries), key)
