"""Tests for the recurrent network and language identification."""

import random

import numpy as np
import pytest

from fundlens.llm import queries
from fundlens.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language,
    detect_language_spans,
)
from fundlens.llm.recurrent import Network
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    LANGUAGES,
    make_documents_df,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_tuples


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    rows = [
        (n, random_text(rng, 30, lang), lang) for n, lang in enumerate(LANGUAGES * 20)
    ]
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [*rows, rows[0], (90, None, "dd"), (91, "1 2", "ee"), (92, "x")],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, steps=120)


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(param.astype(np.float64) for param in Network.random(3, 4, rng))
    )
    batch = (
        rng.integers(97, 100, (9, 5)),
        rng.integers(3, size=(9, 5)),
        rng.random((9, 5)),
    )
    for index, gradient in enumerate(network.gradient(*batch)[1]):
        perturbation = rng.normal(0, 1e-6, gradient.shape)
        loss_plus, loss_minus = (
            network._replace(
                **{Network._fields[index]: network[index] + step}
            ).gradient(*batch)[0]
            for step in (perturbation, -perturbation)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-5
        )


def test_prediction_depends_on_left_and_right_context():
    network = Network.random(2, 4, np.random.default_rng(0))
    windows = np.array([list(b"abc"), list(b"xbc"), list(b"abx")]).T
    assert len(set(network.probabilities(windows)[0, 1].tolist())) == 3


def test_predicts_majority_language_and_marks_letterless_texts_undetermined(
    spark, model
):
    rng = random.Random(1)
    mixed_text = random_text(rng, 10_000, "aa") + " " + random_text(rng, 30_000, "bb")
    texts = [
        None,
        "",
        "12 €…😀",
        random_text(rng, 2, "cc"),
        random_text(rng, 9, "bb").upper(),
        mixed_text,
    ]
    predictions_df = identify_language(
        with_conflicting_columns(make_documents_df(spark, texts), "score"), model
    )
    _, languages, scores = zip(
        *collect_tuples(predictions_df, "doc_id", "lang_pred", "score")
    )
    assert model.languages == LANGUAGES
    assert languages == ("und", "und", "und", "cc", "bb", "bb")
    assert scores[:3] == (0, 0, 0) and 0.7 < scores[5] < 0.9


def test_detects_language_spans_in_mixed_text(spark, model):
    rng = random.Random(2)
    first = random_text(rng, 100, "aa")
    second = random_text(rng, 100, "cc")
    spans_df = detect_language_spans(
        make_documents_df(spark, [None, f"{first} {second}"]), model
    )
    (_, null_text_spans), (_, spans) = collect_tuples(spans_df, "doc_id", "spans")
    long_spans = [
        tuple(span.values()) for span in spans if span["end"] - span["start"] > 20
    ]
    boundary = pytest.approx(len(first), abs=4)
    assert null_text_spans == []
    assert long_spans == [
        ("aa", 0, boundary),
        ("cc", boundary, len(f"{first} {second}".encode())),
    ]


def test_language_filter_keeps_matching_rows_unchanged(spark, model):
    texts = [None, "123", "kalomi tane", "kalomi tane", "данеко листов"]
    corpus_df = with_conflicting_columns(
        make_documents_df(spark, texts), "score", "lang_pred"
    )
    assert (
        collect_tuples(filter_by_language(corpus_df, model))
        == collect_tuples(corpus_df)[2:]
    )
    assert collect_tuples(filter_by_language(corpus_df, model, ["cc"]), "doc_id") == [
        (4,)
    ]


def test_training_is_independent_of_ids_and_partitioning(labelled, model):
    refitted_model = fit_language_model(
        labelled.drop("doc_id").repartition(7), steps=120
    )
    assert all(map(np.array_equal, model.network, refitted_model.network))


def test_predicts_undetermined_without_training_data(spark):
    model = fit_language_model(make_documents_df(spark, []))
    assert collect_tuples(
        identify_language(make_documents_df(spark, ["abc"]), model), "lang_pred"
    ) == [("und",)]
    assert identify_language(make_documents_df(spark, []), model).collect() == []


def test_filter_drops_only_letterless_texts_from_unlabelled_corpus(spark):
    corpus_df = make_documents_df(spark, [None, "123", "kalomi tane"])
    model = fit_language_model(corpus_df)
    assert (
        collect_tuples(filter_by_language(corpus_df, model))
        == collect_tuples(corpus_df)[2:]
    )
    assert filter_by_language(corpus_df, model, ["aa"]).collect() == []


def test_held_out_accuracy(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(data_dir, "documents")
    }
    predictions = collect_tuples(queries.document_languages(spark, data_dir))
    correct = [
        lang == true_labels[doc_id]
        for doc_id, held_out, lang, _ in predictions
        if held_out
    ]
    assert (
        len(predictions) == len(true_labels)
        and len(correct) > 200
        and np.mean(correct) > 0.98
    )
