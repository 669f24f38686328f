"""Tests for selecting texts that are missing from a ledger or cache."""

import hashlib
from collections import Counter

import pytest

from fundlens.llm import key_filter
from fundlens.llm.content_store import get_pending_texts
from tests.llm.support import make_documents_df

DIGEST_COUNTS_SCHEMA = "digest binary, n_rows bigint, task array<string>"
TEXTS = [f"text {number}" for number in range(200)] + [
    "text 3",
    "text 5",
    "text 7",
    None,
    "",
] * 30


def task_of(text: str) -> list[str] | None:
    return {"5": None, "7": ["new"]}.get(text[-1:], ["old", "new"])


def make_digest_counts_df(spark, texts, task_fn=task_of):
    counts = Counter(text or "" for text in texts)
    rows = [
        (hashlib.sha256(text.encode()).digest(), n, task_fn(text))
        for text, n in counts.items()
    ]
    return spark.createDataFrame(rows, DIGEST_COUNTS_SCHEMA)


@pytest.mark.parametrize(
    ("filter_words", "capacity"),
    [(key_filter.FILTER_WORDS, 1000), (1, 1000), (key_filter.FILTER_WORDS, 0)],
    ids=["sparse filter", "crowded filter", "beyond capacity"],
)
def test_returns_each_pending_text_once_with_its_task(
    spark, monkeypatch, filter_words, capacity
):
    monkeypatch.setattr(key_filter, "FILTER_WORDS", filter_words)
    pending_df = get_pending_texts(
        make_documents_df(spark, TEXTS), make_digest_counts_df(spark, TEXTS), capacity
    )
    expected = [
        (text, task_of(text))
        for text in {text or "" for text in TEXTS}
        if task_of(text)
    ]
    assert sorted((row.text, row.task) for row in pending_df.collect()) == sorted(
        expected
    )


@pytest.mark.parametrize("texts", [TEXTS, []], ids=["all known", "no rows"])
def test_returns_no_pending_texts_without_tasks(spark, texts):
    digest_counts_df = make_digest_counts_df(spark, texts, lambda text: None)
    assert get_pending_texts(
        make_documents_df(spark, texts), digest_counts_df
    ).isEmpty()
