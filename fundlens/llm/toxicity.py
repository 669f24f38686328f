"""Toxicity scoring using a factorization machine over hashed terms.

The model learns pairwise term interactions as well as per-term weights. Unlike a linear model, it
can therefore distinguish an insult aimed at a group from the same words used separately.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from fundlens.llm.factorization import FactorizationMachine, SparseRows
from fundlens.llm.sampling import sample_balanced_classes
from fundlens.llm.texts import apply_text_kernel
from fundlens.llm.words import hash_words
from fundlens.runtime import materialize, register_module_by_value

register_module_by_value(__name__)

# The feature value of a term that is frequent in toxic texts and absent from all others.
_FULL_SALIENCE = 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """A sorted vocabulary of 32-bit term hashes with their salience and learned parameters."""

    terms: np.ndarray
    salience: np.ndarray
    machine: FactorizationMachine

    def score(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return self.machine.probabilities(self.encode(hash_terms(texts)))

    def encode(self, documents: Sequence[np.ndarray]) -> SparseRows:
        """Encode each of a document's n distinct terms as 1/sqrt(n) plus its salience.

        Length normalization stops noise from accumulating in long texts. Salience is not
        normalized, so a single slur counts equally in long and short texts.
        """
        sizes = np.array([len(terms) for terms in documents])
        terms = np.concatenate(documents)
        term_indices = np.searchsorted(self.terms, terms)
        in_vocab = np.flatnonzero(term_indices < len(self.terms))
        in_vocab = in_vocab[self.terms[term_indices[in_vocab]] == terms[in_vocab]]
        values = (
            self.salience[term_indices[in_vocab]]
            + np.repeat(sizes, sizes)[in_vocab] ** -0.5
        )
        row_offsets = np.searchsorted(in_vocab, np.cumsum([0, *sizes]))
        return SparseRows(
            row_offsets, term_indices[in_vocab], values.astype(np.float32)
        )


def hash_terms(texts: Sequence[str]) -> list[np.ndarray]:
    """Return 32-bit hashes of each text's distinct words, ignoring case."""
    words = hash_words(texts)
    keys = np.sort(
        (words.owners() << 32) | (words.hashes >> np.uint64(32)).astype(np.int64)
    )
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return np.split(
        keys.astype(np.int32), np.searchsorted(keys, np.arange(1, len(texts)) << 32)
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 12000,
    max_terms: int = 1 << 17,
    factors: int = 7,
    steps: int = 800,
    seed: int = 0,
) -> ToxicityModel:
    """Train on ``documents`` joined to ``labels`` on ``doc_id``, with target ``toxic`` (0 or 1).

    Up to ``max_examples`` untruncated documents are sampled, with balanced classes where possible.
    Null labels and labels with no matching document are ignored; a document with both labels counts
    once per class. The vocabulary is the top ``max_terms`` terms by salience, then frequency, among
    those in at least two examples. With no training examples, every score is 0.
    """
    examples, targets = _sample_training_examples(documents, labels, max_examples)
    terms, salience = _select_vocabulary(examples, targets, max_terms)
    rng = np.random.default_rng(seed)
    model = ToxicityModel(
        terms, salience, FactorizationMachine.random(len(terms), factors, rng)
    )
    if examples:
        model.machine.train(
            lambda batch: model.encode([examples[i] for i in batch]),
            targets,
            steps,
            rng,
        )
    else:
        model.machine.bias = -np.inf
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or overwrite a ``score`` column with values from 0 to 1. No shuffle is needed.

    Only ``text`` is read. Null texts and texts with no vocabulary terms get the model's base rate.
    """

    def score_batch(texts: list[str]) -> Iterator[tuple[float]]:
        return zip(model.score(texts).tolist())

    return apply_text_kernel(documents, "score double", lambda: score_batch)


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sampled examples' terms and labels, ordered deterministically by content hash."""
    parsed_labels_df = labels.select(
        "doc_id", col("toxic").try_cast("int").alias("toxic")
    )
    valid_labels_df = parsed_labels_df.filter(col("toxic").isin(0, 1)).join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels_df = sample_balanced_classes(
        materialize(valid_labels_df), "toxic", "doc_id", max_examples
    )
    texts_df = documents.select("doc_id", "text").join(
        broadcast(sampled_labels_df), "doc_id"
    )
    terms_df = apply_text_kernel(
        texts_df, "terms array<int>", lambda: lambda texts: zip(hash_terms(texts))
    )
    sample_df = terms_df.groupBy("doc_id", "toxic").agg(F.max("terms").alias("terms"))
    table = sample_df.select(
        xxhash64("terms", "toxic").alias("order"), "terms", "toxic"
    ).toArrow()
    order = np.argsort(table["order"].to_numpy())
    examples = [row.values.to_numpy() for row in table["terms"]]
    return [examples[i] for i in order], table["toxic"].to_numpy()[order]


def _select_vocabulary(
    examples: Sequence[np.ndarray], targets: np.ndarray, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected vocabulary as sorted term hashes, along with their salience."""
    empty = np.empty(0, np.int32)
    terms, doc_freq = np.unique(np.concatenate([empty, *examples]), return_counts=True)
    terms = terms[doc_freq > 1]
    doc_freq = doc_freq[doc_freq > 1]
    toxic_terms = np.sort(
        np.concatenate([empty, *(examples[i] for i in np.flatnonzero(targets))])
    )
    toxic_freq = np.searchsorted(toxic_terms, terms, "right") - np.searchsorted(
        toxic_terms, terms
    )
    salience = _compute_salience(
        toxic_freq, doc_freq, (targets.sum() + 0.5) / (len(targets) + 1)
    )
    top_indices = np.sort(np.lexsort([-doc_freq, -salience])[:max_terms])
    return terms[top_indices], salience[top_indices].astype(np.float32)


def _compute_salience(
    toxic_freq: np.ndarray, doc_freq: np.ndarray, base_rate: float
) -> np.ndarray:
    """Score each term's association with toxicity, shrinking to 0 when explained by chance.

    The maximum log-likelihood ratio among n uninformative terms is about ln n.
    """
    toxic_rate = toxic_freq / doc_freq
    llr = toxic_freq * np.log(np.maximum(toxic_rate, 1e-9) / base_rate)
    llr += (doc_freq - toxic_freq) * np.log(
        np.maximum(1 - toxic_rate, 1e-9) / (1 - base_rate)
    )
    noise_floor = np.log(len(doc_freq) + 1) / 2
    excess_rate = np.maximum(toxic_rate - base_rate, 0) / (1 - base_rate)
    return (
        _FULL_SALIENCE * excess_rate * (1 - noise_floor / np.maximum(llr, noise_floor))
    )
