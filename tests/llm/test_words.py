"""Tests for word hashing, text kernels and the Bloom filter on join keys."""

import regex
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col, lit, unhex, when

from fundlens.llm import key_filter
from fundlens.llm.sampling import sample_balanced_classes
from fundlens.llm.texts import CHUNK_BYTES, apply_text_kernel
from fundlens.llm.words import is_visible, hash_words, word_spans
from tests.llm.support import make_documents_df, physical_plan
from tests.support import make_df, collect_tuples

TEXTS = st.lists(st.text("abAB ßSİé́ж漢😀1,\n\t\0", max_size=30), max_size=5)


@given(TEXTS)
def test_word_hashes_match_iff_casefolded_words_match(texts):
    expected = [text.casefold().split() for text in texts]
    actual = hash_words(texts, is_visible)
    assert actual.owners().tolist() == [
        n for n, words in enumerate(expected) for _ in words
    ]
    pairs = set(zip(sum(expected, []), actual.hashes.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({value for _, value in pairs})
    )


@given(TEXTS)
def test_spans_align_with_hashes_when_casefolding_changes_length(texts):
    text = "".join(texts)
    expected = [
        list(match.span()) for match in regex.finditer(r"[\p{L}\p{N}\p{M}]+", text)
    ]
    assert word_spans(text).tolist() == expected
    assert len(hash_words([text]).hashes) == len(expected)


def test_word_hash_is_independent_of_position_in_long_text():
    assert (
        len(set(hash_words(["seven " * 50_000, "x" * 100_000 + " Seven"]).hashes)) == 2
    )


def test_text_kernel_runs_once_on_full_texts_and_handles_nulls_and_invalid_utf8(spark):
    long_text = "é" * CHUNK_BYTES
    invalid_utf8 = when(col("doc_id") == 3, unhex(lit("61FF")).cast("string"))
    df = make_documents_df(spark, [None, long_text, long_text, "x"]).withColumn(
        "text", coalesce(invalid_utf8, "text")
    )
    lengths_df = apply_text_kernel(
        df, "n_chars int", lambda: lambda texts: zip(map(len, texts))
    )
    assert collect_tuples(lengths_df, "doc_id", "n_chars") == [
        (0, 0),
        (1, len(long_text)),
        (2, len(long_text)),
        (3, 2),
    ]
    assert physical_plan(lengths_df.filter("n_chars > 0")).count("ArrowEvalPython") == 1


def test_anti_join_is_exact_with_saturated_bloom_filter(spark, monkeypatch):
    df = make_df(
        spark, "note string, id bigint", [("row", n) for n in [None, 7, *range(600)]]
    )
    keys_df = spark.range(0, 600, 2)
    expected = [("row", None), *sorted(("row", n) for n in [7, *range(1, 600, 2)])]
    assert key_filter.split_by_bloom_filter(df, keys_df, "id")[0].count() == 300
    monkeypatch.setattr(key_filter, "FILTER_WORDS", 1)
    assert key_filter.split_by_bloom_filter(df, keys_df, "id")[0].count() == 601
    assert collect_tuples(key_filter.anti_join_keys(df, keys_df, "id")) == expected


def test_balanced_sample_is_bounded_keeps_rare_classes_and_ignores_partitioning(spark):
    label = when(col("id") < 10, "rare").when(col("id") < 2000, "common")
    df = spark.range(2500).withColumn("label", label)
    sample = collect_tuples(sample_balanced_classes(df, "label", "id", 200))
    assert [name for _, name in sample].count("rare") == 10 and 80 < len(sample) <= 200
    assert (
        collect_tuples(sample_balanced_classes(df.repartition(5), "label", "id", 200))
        == sample
    )
