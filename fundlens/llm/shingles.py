"""Per-task near-duplicate detection: MinHash sketching and clustering of a bounded set of texts."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np

from fundlens.llm.bag_minhash import Bag, compute_signatures
from fundlens.llm.words import is_visible, hash_ngrams, hash_words
from fundlens.runtime import register_module_by_value

register_module_by_value(__name__)

# Floating-point tolerance, so a similarity exactly at the threshold counts as a match.
TOLERANCE = 1e-12


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate threshold and locality-sensitive hashing (LSH) settings.

    Each text is represented as a multiset of shingles of ``shingle_words`` whitespace-delimited,
    case-insensitive words. A shorter text, even an empty one, is a single shingle. Two texts match
    if the weighted Jaccard similarity of their multisets is at least ``threshold``.

    Texts are compared only if their signatures match in one of ``bands`` bands of ``band_size``
    components. With the defaults, the false-negative rate at the threshold is three in a million.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5

    def bags(self, texts: Sequence[str]) -> list[Bag]:
        """Return the shingle hashes and their counts for each text."""
        words = hash_words(texts, is_visible)
        width = self.shingle_words
        padded = np.insert(words.hashes, np.repeat(words.bounds[1:], width), 0)
        shingles = hash_ngrams(padded, width)
        starts = words.bounds[:-1] + width * np.arange(len(texts))
        ends = starts + np.maximum(np.diff(words.bounds) - width + 1, 1)
        return [
            Bag(*np.unique(shingles[a:b], return_counts=True))
            for a, b in zip(starts, ends)
        ]

    def sketch(self, texts: Sequence[str]) -> Iterator[tuple[bytes, int, np.ndarray]]:
        """Yield each text's bag digest, shingle count and LSH bucket key per band."""
        bags = self.bags(texts)
        signatures = compute_signatures(bags, self.bands * self.band_size)
        buckets = (
            signatures.reshape(len(bags), self.bands, -1).sum(axis=2).view(np.int64)
        )
        for bag, bucket_keys in zip(bags, buckets):
            digest = blake2b(
                bag.elements + bag.weights.view(np.uint64), digest_size=16
            ).digest()
            yield digest, int(bag.weights.sum()), bucket_keys

    def units(self, texts: Sequence[str]) -> Iterator[tuple[np.ndarray]]:
        """Hash each shingle occurrence per text, reducing multiset overlap to set intersection."""
        return ((bag.units().view(np.int64),) for bag in self.bags(texts))

    def merge_labels(
        self,
        texts: Sequence[str],
        buckets: np.ndarray,
        labels: np.ndarray,
        blocks: np.ndarray,
    ) -> np.ndarray:
        """Assign each text the minimum label in its connected component of near duplicates.

        If ``blocks`` has two distinct values, only cross-block pairs are compared. A pair is also
        skipped if it already shares a label, shares no bucket, or either text has too few shingles
        in common with all other texts combined. Remaining pairs are verified by exact overlap.
        """
        sizes, shared_ids, n_distinct = _index_shared_units(self.bags(texts))
        shared_counts = np.array(list(map(len, shared_ids)))
        min_overlap_ratio = self.threshold / (1 + self.threshold) - TOLERANCE
        is_single_block = blocks.min() == blocks.max()
        labels = labels.copy()
        in_current_text = np.zeros(n_distinct, bool)

        eligible = np.flatnonzero(shared_counts >= (self.threshold - TOLERANCE) * sizes)
        for offset, current in enumerate(eligible[:-1], start=1):
            candidates = eligible[offset:]
            candidates = candidates[
                (labels[candidates] != labels[current])
                & (is_single_block | (blocks[candidates] != blocks[current]))
                & (
                    np.minimum(shared_counts[candidates], shared_counts[current])
                    >= min_overlap_ratio * (sizes[candidates] + sizes[current])
                )
            ]
            candidates = candidates[
                (buckets[candidates] == buckets[current]).any(axis=1)
            ]
            if not len(candidates):
                continue
            in_current_text[shared_ids[current]] = True
            overlap_mask = in_current_text[
                np.concatenate([shared_ids[i] for i in candidates.tolist()])
            ]
            in_current_text[shared_ids[current]] = False
            starts = np.cumsum(shared_counts[candidates]) - shared_counts[candidates]
            overlaps = np.add.reduceat(overlap_mask, starts, dtype=np.int32)
            matches = candidates[
                overlaps >= min_overlap_ratio * (sizes[candidates] + sizes[current])
            ]
            if len(matches):
                labels_to_merge = np.append(labels[matches], labels[current])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels


def _index_shared_units(
    bags: Sequence[Bag],
) -> tuple[np.ndarray, list[np.ndarray], int]:
    """Return bag sizes, the unit ids each bag shares with others, and the distinct unit count."""
    units = [bag.units() for bag in bags]
    sizes = np.array(list(map(len, units)))
    _, unit_ids, doc_freq = np.unique(
        np.concatenate(units), return_inverse=True, return_counts=True
    )
    ids_by_bag = np.split(unit_ids, np.cumsum(sizes)[:-1])
    return sizes, [ids[doc_freq[ids] > 1] for ids in ids_by_bag], len(doc_freq)
