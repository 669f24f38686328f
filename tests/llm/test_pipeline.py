"""Tests for each stage of the corpus pipeline. The texts and the credential are synthetic."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fundlens.runtime import materialize
from tests.llm.support import DOCUMENTS_SCHEMA, random_text, with_conflicting_columns
from tests.support import make_df, collect_tuples


def write_tables(spark, output_dir, rows, benchmark_items):
    corpus_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), "score", "class_id", "findings", "size"
    )
    pq.write_table(corpus_df.toArrow(), output_dir / "documents.parquet")
    benchmark_df = make_df(
        spark, "item_id bigint, text string", enumerate(benchmark_items)
    )
    pq.write_table(benchmark_df.toArrow(), output_dir / "benchmark.parquet")
    return corpus_df


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    item = random_text(rng, 20)
    clean_texts = [random_text(rng, 80) for _ in range(20)]
    dirty_texts = [
        None,
        "",
        "12 34",
        clean_texts[0],
        clean_texts[1] + " tail",
        f"{random_text(rng, 80)} {item}",
    ]
    dirty_texts.append(random_text(rng, 80) + " password=made-up-value")
    sources = ["rare", *["usual"] * 20, None]
    rows = [
        (n, text, "aa", sources[n % 22], 1)
        for n, text in enumerate(clean_texts + dirty_texts)
    ]
    corpus_df = write_tables(spark, tmp_path, [*rows, rows[2]], [item])
    input_dtypes, outputs = corpus_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        corpus_df = materialize(stage(spark, corpus_df, str(tmp_path)))
        outputs.append(collect_tuples(corpus_df, "doc_id", "text"))
        assert corpus_df.dtypes[: len(input_dtypes)] == input_dtypes

    clean_rows = list(enumerate(clean_texts))
    assert [n for n, _ in outputs[0] if n >= 20] == [23, 24, 25, 26]
    assert outputs[1] == [*clean_rows, rows[25][:2], rows[26][:2]]
    assert outputs[2] == [*clean_rows, rows[26][:2]]
    assert outputs[3] == [
        *clean_rows,
        (26, dirty_texts[-1].replace("made-up-value", "<SECRET>")),
    ]
    assert outputs[4].count(clean_rows[0]) == 3 and len(outputs[4]) == 21


@pytest.mark.parametrize(
    ("name", "survivors"),
    [
        ("language_id", [None, 3, 3, 4]),
        ("near_dedup", [None, 1, 3, 4]),
        ("decontamination", [None, 1, 2, 3, 3, 4]),
        ("secret_scan", [None, 1, 2, 3, 3, 4]),
        ("source_mix", [None, 3, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, name, survivors
):
    rng = random.Random(1)
    texts = {
        None: random_text(rng, 30),
        1: None,
        2: "",
        3: random_text(rng, 30),
        4: random_text(rng, 100_000),
    }
    rows = [(doc_id, texts[doc_id], None, None, None) for doc_id in (*texts, 3)]
    corpus_df = write_tables(
        spark, tmp_path, rows, [None, "an item that no text holds"]
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, corpus_df, str(tmp_path))
    assert result_df.dtypes[: len(corpus_df.columns)] == corpus_df.dtypes
    assert collect_tuples(result_df, "doc_id", "text", "size") == [
        (n, texts[n], "mine") for n in survivors
    ]


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
