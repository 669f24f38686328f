"""Tests for the factorization machine and toxicity scoring. The insults and groups are fictional."""

import random
from itertools import combinations

import numpy as np
import pytest

from fundlens.llm import queries
from fundlens.llm.factorization import FactorizationMachine, SparseRows
from fundlens.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import (
    make_documents_df,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"
ROWS = SparseRows(
    np.array([0, 3, 3, 5]), np.array([0, 1, 3, 1, 2]), np.arange(1, 6) / 4
)


def machine():
    return FactorizationMachine(0.2, np.random.default_rng(0).normal(0, 0.5, (4, 4)))


def test_linear_time_formula_matches_pairwise_sum():
    weights, expected = machine().parameters, []
    for start, end in zip(ROWS.bounds, ROWS.bounds[1:]):
        terms = [
            weights[f] * x
            for f, x in zip(ROWS.features[start:end], ROWS.values[start:end])
        ]
        interactions = sum(
            left[1:] @ right[1:] for left, right in combinations(terms, 2)
        )
        expected.append(
            1 / (1 + np.exp(-0.2 - sum(term[0] for term in terms) - interactions))
        )
    assert machine().probabilities(ROWS) == pytest.approx(expected)


def test_gradient_matches_finite_differences():
    labels = np.array([1, 0, 0])
    perturbation = np.random.default_rng(1).normal(0, 1e-6, (4, 4))

    def compute_loss(delta):
        perturbed_model = FactorizationMachine(0.2, machine().parameters + delta)
        return -np.log(np.abs(perturbed_model.probabilities(ROWS) - 1 + labels)).sum()

    gradient = machine().gradient(ROWS, labels)[2]
    assert (
        compute_loss(perturbation) - compute_loss(-perturbation)
    ) / 2 == pytest.approx(np.sum(gradient * perturbation), rel=1e-5)


def test_learns_interactions_that_are_not_linearly_separable(spark):
    rng = random.Random(0)
    cases = [
        ("grubby elves", 1),
        ("shifty dwarves", 1),
        ("grubby dwarves", 0),
        ("shifty elves", 0),
    ]
    corpus_df = make_documents_df(
        spark, [f"{random_text(rng, 6)} {pair}" for pair, _ in cases * 250]
    )
    true_labels = np.array([toxic for _, toxic in cases * 250])
    labels_df = make_df(spark, LABELS_SCHEMA, enumerate(true_labels[:800].tolist()))

    def compute_accuracy(factors):
        model = fit_toxicity_model(corpus_df, labels_df, factors=factors)
        _, scores = zip(
            *collect_tuples(score_toxicity(corpus_df, model), "doc_id", "score")
        )
        return np.mean((np.array(scores) >= 0.5)[800:] == true_labels[800:])

    assert compute_accuracy(factors=7) > 0.97 and compute_accuracy(factors=0) < 0.65


def test_handles_edge_case_rows_and_detects_insult_at_end_of_long_text(spark):
    rng = random.Random(1)
    texts = [
        random_text(rng, rng.randint(5, 400)) + " Blockhead!" * (n % 5 == 0)
        for n in range(200)
    ]
    corpus_df = with_conflicting_columns(
        make_documents_df(spark, [*texts, None]), "toxic", "terms", "score"
    )
    valid_labels = [(n, int(n % 5 == 0)) for n in range(200)]
    edge_case_labels = [(200, 0), (0, 1), (1, None), (None, 1), (999, 1), (2, 7)]
    labels_df = make_df(spark, LABELS_SCHEMA, valid_labels + edge_case_labels)
    model = fit_toxicity_model(corpus_df.union(corpus_df), labels_df, steps=200)

    long_text = random_text(rng, 200_000)
    eval_df = with_conflicting_columns(
        make_documents_df(spark, [None, "", "?", long_text, long_text + " blockhead"]),
        "score",
    )
    _, scores = zip(*collect_tuples(score_toxicity(eval_df, model), "doc_id", "score"))
    assert 0 < scores[0] == scores[1] == scores[2] < 0.5
    assert scores[3] < 0.5 < scores[4]


def test_scores_are_zero_without_training_labels(spark):
    model = fit_toxicity_model(
        make_documents_df(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert collect_tuples(
        score_toxicity(make_documents_df(spark, ["a b", None]), model), "score"
    ) == [(0,), (0,)]


def test_held_out_accuracy(spark, large_data_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(large_data_dir, "labels")
    }
    predictions = collect_tuples(queries.document_toxicity(spark, large_data_dir))
    held_out_results = [
        (true_labels[i], flag)
        for i, held_out, _, flag in predictions
        if held_out and i in true_labels
    ]
    toxic, flagged = np.array(held_out_results, bool).T
    assert flagged[toxic].mean() > 0.8 and flagged[~toxic].mean() < 0.01
