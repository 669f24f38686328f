"""Tests for token counts against the tokenizer libraries, and for the token count cache."""

import os
from pathlib import Path

import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import lit

from fundlens.errors import ConfigurationError
from fundlens.llm import queries
from fundlens.llm.token_counts import (
    TOKENIZER_DIR_ENV_VAR,
    count_tokens,
    load_tokenizer_file,
)
from tests.llm.support import (
    make_documents_df,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_tuples

PIECES = "piece_bpe_32k.model"
BYTES = "byte_bpe_50k.json"
TEXTS = [
    None,
    "",
    " ",
    "a  b\n",
    "<s> 😀 <|endoftext|></s>",
    "é",
    "é",
    "é",
    "word " * 30_000,
]


def make_reference_counter(file_name):
    path = str(Path(os.environ[TOKENIZER_DIR_ENV_VAR], file_name))
    if file_name == PIECES:
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_shared_cache_keeps_separate_counts_per_tokenizer(spark, tmp_path):
    corpus_df = with_conflicting_columns(
        make_documents_df(spark, TEXTS), "digest", "n_tokens"
    )
    for file_name in (PIECES, BYTES):
        reference_counter = make_reference_counter(file_name)
        counts_df = count_tokens(
            corpus_df, load_tokenizer_file(file_name), str(tmp_path)
        )
        assert collect_tuples(counts_df, "doc_id", "n_bytes", "n_tokens", "digest") == [
            (n, len((text or "").encode()), reference_counter(text or ""), "mine")
            for n, text in enumerate(TEXTS)
        ]


def test_reuses_cache_hits_and_tokenizes_only_distinct_misses(spark, tmp_path):
    tokenizer_file = load_tokenizer_file(PIECES)
    cache_path_a, cache_path_b = (
        str(tmp_path / name / tokenizer_file.version()) for name in "ab"
    )
    count_tokens(
        make_documents_df(spark, ["old"] * 50), tokenizer_file, str(tmp_path / "a")
    )
    sentinel_df = spark.read.parquet(cache_path_a).withColumn(
        "n_tokens", lit(-1).cast("long")
    )
    sentinel_df.union(sentinel_df).write.parquet(cache_path_b)

    counts_df = count_tokens(
        make_documents_df(spark, ["old", "new", "new"]),
        tokenizer_file,
        str(tmp_path / "b"),
    )
    assert collect_tuples(counts_df, "doc_id", "n_tokens") == [(0, -1), (1, 1), (2, 1)]
    assert collect_tuples(spark.read.parquet(cache_path_b), "n_tokens") == [
        (-1,),
        (-1,),
        (1,),
    ]


def test_empty_input_returns_no_rows_and_missing_tokenizer_raises(spark, tmp_path):
    assert (
        count_tokens(
            make_documents_df(spark, []), load_tokenizer_file(PIECES), str(tmp_path)
        ).count()
        == 0
    )
    with pytest.raises(ConfigurationError, match=TOKENIZER_DIR_ENV_VAR):
        load_tokenizer_file(PIECES, str(tmp_path))


def test_query_matches_reference_tokenizer(spark, data_dir):
    reference_counter = make_reference_counter(PIECES)
    assert collect_tuples(queries.document_tokens(spark, data_dir)) == sorted(
        (
            row["doc_id"],
            len(row["text"].encode()),
            (n := reference_counter(row["text"])),
            n > 4096,
        )
        for row in read_table_rows(data_dir, "documents")
    )
