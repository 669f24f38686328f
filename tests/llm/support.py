"""Test helpers and small corpora. All text defined here is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_same_table, make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_SYLLABLES = {
    "aa": "ka lo mi ta ne ru so pa".split(),
    "bb": "sch ung ber ein lich keit zü".split(),
    "cc": "да не ко ли ст пр ов".split(),
}
LANGUAGES = tuple(_SYLLABLES)


def words(rng: random.Random, word_count: int, lang: str = "aa") -> list[str]:
    """Generate random words in a synthetic language."""
    return [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(word_count)
    ]


def random_text(rng: random.Random, word_count: int, lang: str = "aa") -> str:
    """Generate random text with ``word_count`` words."""
    return " ".join(words(rng, word_count, lang))


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def with_conflicting_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names may collide with an operator's internal columns."""
    return rows.withColumns({name: lit("mine") for name in (*names, "with.dot")})


def read_table_rows(folder: str, name: str) -> list[dict]:
    """Read all rows of a sample table as dictionaries."""
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def assert_matches_duckdb(result: DataFrame, sql: str, folder: str) -> None:
    """Assert that ``result`` matches a DuckDB query on every column the query returns."""
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "conversations"):
        connection.read_parquet(str(Path(folder, f"{name}.parquet"))).create_view(name)
    expected = connection.sql(sql).to_arrow_table()
    assert_same_table(result.select(*expected.column_names).toArrow(), expected)


def physical_plan(rows: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()
