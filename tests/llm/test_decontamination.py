"""Tests for benchmark decontamination against a reference edit distance implementation."""

import random
from difflib import SequenceMatcher

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fundlens.llm import decontamination, queries
from fundlens.llm.decontamination import (
    NgramIndex,
    drop_contaminated,
    find_contamination,
)
from fundlens.llm.edit_distance import closest_passage
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_tuples

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = "Which große river runs through the old town?"


def edit_distance_last_row(pattern, text, anchored=False):
    row = [column * anchored for column in range(len(text) + 1)]
    for row_index, pattern_symbol in enumerate(pattern, start=1):
        prev_row, row = row, [row_index]
        for column, symbol in enumerate(text):
            row.append(
                min(
                    prev_row[column] + (symbol != pattern_symbol),
                    prev_row[column + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    distance, start, end = closest_passage(pattern, text)
    assert distance == min(edit_distance_last_row(pattern, text))
    assert (
        distance == edit_distance_last_row(pattern, text[start:end], anchored=True)[-1]
    )


@pytest.mark.parametrize("index_chars", [150, 1 << 20])
def test_finds_all_matches_within_max_edit_distance(spark, index_chars):
    rng = random.Random(0)
    items = [rng.choices("abcd", k=rng.randint(5, 16)) for _ in range(20)]
    texts = [rng.choices("abcd", k=rng.randint(0, 60)) for _ in range(120)]
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := min(edit_distance_last_row(item, text))) <= len(item) // 4
    ]
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    corpus_df = make_documents_df(spark, map(" ".join, texts))
    matches_df = find_contamination(corpus_df, benchmark_df, index_chars=index_chars)
    assert (
        len(expected) > 100
        and collect_tuples(matches_df, "doc_id", "item_id", "distance") == expected
    )
    clean_df = drop_contaminated(corpus_df, benchmark_df, index_chars=index_chars)
    clean_ids = set(range(len(texts))) - {doc_id for doc_id, _, _ in expected}
    assert clean_ids and collect_tuples(clean_df, "doc_id") == list(
        zip(sorted(clean_ids))
    )


@given(
    st.lists(st.text("abcdef", min_size=1, max_size=14), min_size=1, max_size=5),
    st.lists(st.text("abcdef", max_size=30), min_size=1, max_size=5),
    st.sampled_from([0.0, 0.25, 0.5]),
)
def test_candidate_pruning_has_no_false_negatives(items, texts, error_rate):
    index = NgramIndex(range(len(items)), list(map(" ".join, items)), error_rate, 1, 15)
    for text, (matches,) in zip(texts, index.search(list(map(" ".join, texts)))):
        assert [match[:2] for match in matches] == [
            (item_id, distance)
            for item_id, item in enumerate(items)
            if (distance := min(edit_distance_last_row(item, text)))
            <= len(item) * error_rate
        ]


def test_skips_edit_distance_for_phrase_shared_by_all_items(monkeypatch):
    rng = random.Random(4)
    phrase = "which of the following is true about the"
    verified_patterns = []

    def spy_closest_passage(pattern, text):
        verified_patterns.append(pattern)
        return closest_passage(pattern, text)

    monkeypatch.setattr(decontamination, "closest_passage", spy_closest_passage)
    items = [f"{phrase} {random_text(rng, 40)}" for _ in range(500)]
    texts = [
        f"{random_text(rng, 100)} {passage} {random_text(rng, 100)}"
        for passage in (phrase, items[7])
    ]
    results = NgramIndex(range(len(items)), items, 0.25, 5, 13).search(texts)
    assert [[match[:2] for match in matches] for (matches,) in results] == [
        [],
        [(7, 0)],
    ]
    assert len(verified_patterns) == 1


def test_locates_edited_item_at_end_of_long_text(spark):
    edited_item = "WHICH GROSSE!! river\nflows through, the very old town"
    text = f"Straße 😀 {random_text(random.Random(1), 200_000)} {edited_item}."
    edge_case_items = [(1, QUESTION), (1, QUESTION), (2, None), (3, ""), (4, "the")]
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, edge_case_items)
    [match] = collect_tuples(
        find_contamination(make_documents_df(spark, [text]), benchmark_df)
    )
    assert match[:3] == (0, 1, 2) and text[match[3] : match[4]] == edited_item


@pytest.mark.parametrize("error_rate", [0.0, 0.25])
def test_partial_matches_equal_longest_common_substrings(spark, error_rate):
    rng = random.Random(2)
    items = [rng.choices("abc", k=rng.randint(8, 30)) for _ in range(12)]
    texts = [rng.choices("abc", k=rng.randint(0, 50)) for _ in range(80)]
    expected = [
        (
            doc_id,
            item_id,
            len(item) - match.size,
            2 * match.a,
            2 * (match.a + match.size) - 1,
        )
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if min(edit_distance_last_row(item, text)) > len(item) * error_rate
        and (
            match := SequenceMatcher(None, text, item, False).find_longest_match()
        ).size
        >= 6
    ]
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    corpus_df = make_documents_df(spark, map(" ".join, texts))
    matches_df = find_contamination(corpus_df, benchmark_df, error_rate, quote_words=6)
    assert (
        len(expected) > 100
        and collect_tuples(matches_df.filter("partial").drop("partial")) == expected
    )


def test_drops_long_partial_matches_but_keeps_short_overlaps(spark):
    rng = random.Random(3)
    item = random_text(rng, 50).split()
    texts = [
        f"{random_text(rng, 40)} {' '.join(item[9:end])} {random_text(rng, 40)}"
        for end in (34, 22, 21)
    ]
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, [(1, " ".join(item))])
    assert collect_tuples(
        drop_contaminated(make_documents_df(spark, texts), benchmark_df), "doc_id"
    ) == [(2,)]


def test_drop_contaminated_filters_by_text_regardless_of_id(spark):
    rows = [
        (None, "fine"),
        (1, None),
        (2, "fine"),
        (2, "fine"),
        (2, QUESTION),
        (None, QUESTION),
    ]
    corpus_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), "item_id", "distance"
    )
    clean_df = drop_contaminated(
        corpus_df, make_df(spark, BENCHMARK_SCHEMA, [(None, QUESTION)])
    )
    assert (
        clean_df.columns == corpus_df.columns
        and collect_tuples(clean_df, "doc_id", "text") == rows[:4]
    )
    assert drop_contaminated(
        corpus_df, make_df(spark, BENCHMARK_SCHEMA, [])
    ).count() == len(rows)


def test_query_flags_documents_containing_benchmark_items(spark, data_dir):
    items = [row["text"].casefold() for row in read_table_rows(data_dir, "benchmark")]
    expected = sorted(
        (row["doc_id"], any(item in row["text"].casefold() for item in items))
        for row in read_table_rows(data_dir, "documents")
    )
    result_df = queries.document_contamination(spark, data_dir)
    assert collect_tuples(result_df, "doc_id", "contaminated") == expected
