"""Tests for BagMinHash, and for near-duplicate clustering against a brute-force reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from fundlens.llm import near_duplicates, queries
from fundlens.llm.bag_minhash import Bag, compute_signatures
from fundlens.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    random_text,
    read_table_rows,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, collect_tuples


def bag(weights):
    return Bag(np.array(list(weights), np.uint64), np.array(list(weights.values())))


def brute_force_clusters(texts):
    tokenized = [(text or "").casefold().split() for text in texts]
    bags = [
        Counter(tuple(tokens[n : n + 5]) for n in range(max(1, len(tokens) - 4)))
        for tokens in tokenized
    ]
    hash_sets = [
        {hash((shingle, n)) for shingle, count in counts.items() for n in range(count)}
        for counts in bags
    ]
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if 9 * len(hash_sets[i] & hash_sets[j]) >= 4 * (
            len(hash_sets[i]) + len(hash_sets[j])
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return list(enumerate(labels))


def apply_random_edits(rng, tokens, n_edits):
    edited = list(tokens)
    for position in rng.sample(range(len(tokens)), n_edits):
        edited[position] = rng.choice("xyz")
    return edited


@pytest.fixture
def seated(monkeypatch):
    """Record the number of candidate rows passed to each verification call."""

    def spy_verify(candidates_df, *args):
        counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    counts = []
    original_verify = near_duplicates._verify
    monkeypatch.setattr(near_duplicates, "_verify", spy_verify)
    return counts


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ({1: 1}, {1: 3}),
        ({1: 700, 2: 5}, {1: 1000, 2: 6, 3: 90}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
        ({n: n % 7 + 1 for n in range(50)}, {n: n % 5 + 1 for n in range(60)}),
    ],
)
def test_signature_collision_rate_matches_weighted_jaccard(one, other):
    jaccard = (Counter(one) & Counter(other)).total() / (
        Counter(one) | Counter(other)
    ).total()
    shifted_bags = [
        {e + 5000 * n: w for e, w in b.items()}
        for n in range(300)
        for b in (one, other)
    ]
    signatures = compute_signatures(list(map(bag, shifted_bags)), 64)
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    variance = jaccard * (1 - jaccard) / 64
    assert estimates.mean() == pytest.approx(jaccard, abs=4 * (variance / 300) ** 0.5)
    assert estimates.var() == pytest.approx(variance, rel=0.3)


def test_signature_is_independent_of_other_bags_in_batch():
    sample_bag = bag({1: 2, 9: 1})
    assert (
        compute_signatures([sample_bag], 32)[0]
        == compute_signatures([bag({5: 10**9}), sample_bag], 32)[1]
    ).all()


@pytest.mark.parametrize("block_weight", [1500, near_duplicates.BLOCK_WEIGHT])
def test_clusters_match_brute_force_regardless_of_block_size(spark, block_weight):
    rng = random.Random(0)
    base = words(rng, 120)
    chain = [words(rng, 100)]
    passage = words(rng, 60)
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    variants = [apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(150)]
    shared_prefix_docs = [passage + words(rng, rng.randint(5, 40)) for _ in range(60)]
    texts = [
        *map(" ".join, variants + chain + shared_prefix_docs),
        *[random_text(rng, 30)] * 80,
    ]
    rng.shuffle(texts)
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts), block_weight=block_weight
    )
    assert collect_tuples(clusters_df, "doc_id", "class_id") == brute_force_clusters(
        texts
    )


def test_similarity_is_weighted_and_threshold_is_inclusive(spark):
    rng = random.Random(1)
    line = random_text(rng, 10) + " "
    tokens_a = words(rng, 14)
    tokens_b = words(rng, 13)
    long_text = random_text(rng, 10**5)
    pairs = [
        (line * 2, line * 20),
        (" ".join(tokens_a), " ".join(tokens_a[:12]).upper()),
    ]
    pairs += [
        (" ".join(tokens_b), " ".join(tokens_b[:11])),
        (None, " \n"),
        ("a b", "a b c"),
    ]
    texts = [
        text for pair in [*pairs, (long_text, long_text + " end")] for text in pair
    ]
    actual = collect_tuples(
        cluster_near_duplicates(make_documents_df(spark, texts)), "doc_id", "class_id"
    )
    assert [label for _, label in actual] == [0, 1, 2, 2, 4, 5, 6, 6, 8, 9, 10, 10]


def test_large_cluster_verifies_each_text_about_once(spark, seated):
    base = random_text(random.Random(2), 200)
    corpus_df = make_documents_df(spark, [f"{base} {n}" for n in range(1000)])
    assert (
        collect_tuples(
            cluster_near_duplicates(corpus_df, block_weight=5000), "class_id"
        )
        == [(0,)] * 1000
    )
    assert seated[0] < 1200 and seated[1] == 0


def test_texts_that_only_share_a_passage_are_not_compared_across_blocks(spark, seated):
    rng = random.Random(3)
    passage = words(rng, 64)
    suffixes = [words(rng, 20) for _ in range(600)]
    # Dropping the last 16 words leaves 64 of 80 shingles, exactly the similarity threshold.
    truncated_suffixes = [suffix[:4] for suffix in suffixes[:20]]
    suffix_variants = [
        [*suffix, str(n)] for suffix in suffixes[20:22] for n in range(200)
    ]
    texts = [
        " ".join(passage + suffix)
        for suffix in suffixes + truncated_suffixes + suffix_variants
    ]
    rng.shuffle(texts)
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts), block_weight=2000
    )
    assert collect_tuples(clusters_df, "doc_id", "class_id") == brute_force_clusters(
        texts
    )
    assert sum(seated) < 6 * len(texts)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (5, "a b"),
        (3, "A  b"),
        (3, "A  b"),
        (7, "c"),
        (7, "c"),
        (None, "c"),
        (None, "c"),
    ]
    corpus_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), "class_id", "bag", "n_rows"
    )
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert collect_tuples(deduplicated_df, "doc_id", "text") == [
        (None, "c"),
        (None, "c"),
        (3, "A  b"),
        (7, "c"),
    ]


def test_query_matches_brute_force(spark, data_dir):
    rows = sorted(read_table_rows(data_dir, "documents"), key=lambda row: row["doc_id"])
    expected = brute_force_clusters([row["text"] for row in rows])
    assert collect_tuples(queries.document_duplicates(spark, data_dir)) == expected
