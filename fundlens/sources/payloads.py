"""Parse raw price service responses. Each fetch is one JSON document with a fund's NAV history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    desc,
    from_json,
    get,
    inline,
    lit,
    regexp_replace,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from fundlens.functions.dates import parse_date
from fundlens.functions.numbers import parse_plain_decimal
from fundlens.operators.conform import add_pushdown_barrier
from fundlens.operators.ranking import first_per_group

# ``seal`` is the checksum field of the parsing envelope, not part of the payload itself.
PAYLOAD_SCHEMA = (
    "struct<meta: struct<scheme_name: string, fund_house: string>,"
    " data: array<struct<date: string, nav: string>>, seal: bigint>"
)
UNKNOWN_FUND_HOUSE = "Unknown"

_HTTP_OK = 200
_UNQUOTED_ITEM = r'("(?:date|nav)"\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)'


def parse_fetches(payloads: DataFrame) -> DataFrame:
    """Return one row per fetch with the scheme name, fund house and raw price ``items``.

    ``reason`` holds the failure reason and is null on success. Also supports streaming input.
    """
    status, body = col("status_code"), col("body")
    reason = (
        when(status.isNull(), "no_response")
        .when(status != _HTTP_OK, "http_error")
        .when(body.isNull(), "not_a_json_object")
        .when(coalesce(array_size(body.data), lit(0)) == 0, "no_prices")
    )
    return _with_parsed_body(payloads).select(
        "fetch_id",
        "scheme_code",
        "fetched_at",
        "status_code",
        coalesce("body.meta.scheme_name", "label").alias("scheme_name"),
        coalesce("body.meta.fund_house", lit(UNKNOWN_FUND_HOUSE)).alias("fund_house"),
        body.data.alias("items"),
        reason.alias("reason"),
    )


def get_failed_fetches(fetches: DataFrame) -> DataFrame:
    """Return the fetches that produced no prices, with their failure reasons."""
    return fetches.filter(col("reason").isNotNull()).select(
        "fetch_id", "scheme_code", "fetched_at", "status_code", "reason"
    )


def get_latest_histories(fetches: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode the items of each fund's latest successful fetch; ``date`` and ``nav`` stay strings.

    ``extra_columns`` lists additional fetch columns to keep.
    """
    latest_fetches = first_per_group(
        fetches.filter(col("reason").isNull()),
        ["scheme_code"],
        [desc("fetched_at"), desc("fetch_id")],
    )
    return latest_fetches.select(
        "scheme_code",
        "scheme_name",
        "fund_house",
        inline("items"),
        "fetched_at",
        *extra_columns,
    )


def validate_price_items(histories: DataFrame) -> DataFrame:
    """Add each item's parsed ``price_date`` and ``price``, and a ``reason`` if either is invalid."""
    typed_df = histories.withColumns(
        {"price_date": parse_date("date"), "price": parse_plain_decimal("nav")}
    )
    reason = when(col("price_date").isNull(), "bad_date").when(
        col("price").isNull() | (col("price") <= 0), "bad_price"
    )
    return typed_df.withColumn("reason", reason)


def _with_parsed_body(payloads: DataFrame) -> DataFrame:
    """Add the parsed payload as ``body``, or null unless it is exactly one complete JSON object.

    Spark's JSON parsers stop after the first value and return partial results on error. The payload
    is therefore parsed as the first of two array elements. The second is a checksum that the payload
    cannot forge, and it is at that index only if the payload is exactly one value. Valid JSON with
    an unexpected field type fails the fast typed parser, and only then is it reparsed as a variant.
    Both parsers would reformat numbers, so numeric item values are quoted first.
    """
    checksum = xxhash64("payload")
    json_text = regexp_replace("payload", _UNQUOTED_ITEM, '$1"$2"')
    envelope = concat(
        lit('{"pair":['), json_text, lit(',{"seal":'), checksum, lit("}]}")
    )
    pair_type = f"array<{PAYLOAD_SCHEMA}>"
    typed_envelope = from_json(
        envelope,
        f"pair {pair_type}, unparsed string",
        {
            "columnNameOfCorruptRecord": "unparsed",
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
        },
    )
    variant_pair = try_variant_get(try_parse_json(envelope), "$.pair", pair_type)
    pair = when(col("typed.unparsed").isNull(), col("typed.pair")).otherwise(
        variant_pair
    )
    parsed = add_pushdown_barrier(
        payloads.withColumn("typed", typed_envelope), "typed"
    ).withColumn("pair", pair)
    return parsed.withColumn(
        "body", when(get("pair", 1)["seal"] == checksum, get("pair", 0))
    )
