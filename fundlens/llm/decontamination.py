"""Detect benchmark contamination in documents using approximate word-level matching.

An item of n words may differ from a passage by k = floor(error_rate * n) word insertions, deletions
or substitutions. If it is split into k + 1 n-grams, at least one must match exactly. Documents are
scanned map-side for exact n-gram hits, and only the window around a hit is verified by edit
distance. No match within the edit budget is missed, and no text is shuffled.

A common phrase may be an n-gram of thousands of items. Since an edit changes at most two bigrams,
items that share too few bigrams with a document are pruned in one vectorized step.

A question quoted without its answer exceeds the edit budget but is still leakage. Hits that fail
verification are therefore extended in both directions, and a long exact match also counts.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, pmod, size, xxhash64

from fundlens.llm.edit_distance import closest_passage
from fundlens.llm.texts import temp_column_name, normalize_text, apply_text_kernel
from fundlens.llm.words import (
    WordHashes,
    concat_ranges,
    hash_ngrams,
    hash_words,
    word_spans,
)
from fundlens.runtime import materialize, register_module_by_value

register_module_by_value(__name__)

ERROR_RATE = 0.25
MIN_WORDS = 5
QUOTE_WORDS = 13
# The amount of benchmark text that is indexed and sent to the tasks at once.
MAX_INDEX_CHARS = 1 << 24

_PREFILTER_BITS = 22
_MATCH_SCHEMA = "struct<item_id: bigint, distance: int, start: bigint, end: bigint, partial: boolean>"

# Maps each index range of identical n-grams to the positions where that n-gram occurs in a text.
Hits = dict[tuple[int, int], list[int]]


class NgramIndex:
    """An index of the n-grams of a bounded set of benchmark items, sorted by hash."""

    def __init__(
        self,
        ids: Sequence[int],
        texts: Sequence[str],
        error_rate: float,
        min_words: int,
        quote_words: int,
    ):
        self.ids = ids
        self.words = hash_words(texts)
        self.quote_words = quote_words
        word_counts = np.diff(self.words.bounds)
        self.budgets = np.floor(word_counts * error_rate + 1e-9).astype(np.int64)
        self.pairs = hash_ngrams(self.words.hashes, 2)
        self.pairs_needed = np.minimum(word_counts - 2 * self.budgets, quote_words) - 1
        # With a small edit budget, split further so that every quotation contains a full n-gram.
        ngram_counts = np.maximum(
            self.budgets + 1, -(-word_counts // ((quote_words + 1) // 2))
        )
        ngram_counts[word_counts < max(1, min_words)] = 0
        items = np.repeat(np.arange(len(ids)), ngram_counts)
        ngram_indices = concat_ranges(ngram_counts)
        offsets = ngram_indices * word_counts[items] // ngram_counts[items]
        lengths = (ngram_indices + 1) * word_counts[items] // ngram_counts[
            items
        ] - offsets

        self.lengths = np.unique(lengths).tolist()
        hashes = np.zeros(len(items), np.uint64)
        positions = self.words.bounds[items] + offsets
        for length in self.lengths:
            length_mask = lengths == length
            hashes[length_mask] = hash_ngrams(self.words.hashes, length)[
                positions[length_mask]
            ]
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.items = items[order]
        self.offsets = offsets[order]

    def search(self, texts: Sequence[str]) -> Iterator[tuple[list[tuple]]]:
        """Yield each text's best match per item found, as (id, distance, start, end, partial)."""
        words = hash_words(texts)
        hits = self._hits(words)
        for text_idx, text in enumerate(texts):
            word_hashes = words.hashes[
                words.bounds[text_idx] : words.bounds[text_idx + 1]
            ]
            matches = (
                list(self._verify(word_hashes, hits[text_idx]))
                if text_idx in hits
                else []
            )
            spans = word_spans(text) if matches else None
            matches_with_offsets = [
                (item_id, distance, spans[start, 0], spans[end - 1, 1], partial)
                for item_id, distance, start, end, partial in matches
            ]
            yield (matches_with_offsets,)

    def _hits(self, words: WordHashes) -> dict[int, Hits]:
        """Return exact n-gram hits keyed by text index, omitting texts with no hits."""
        shift = np.uint64(64 - _PREFILTER_BITS)
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self.hashes >> shift] = True
        text_indices = words.owners()
        hits = defaultdict(lambda: defaultdict(list))
        for length in self.lengths:
            ngram_hashes = hash_ngrams(words.hashes, length)
            positions = np.flatnonzero(prefilter[ngram_hashes >> shift])
            left = np.searchsorted(self.hashes, ngram_hashes[positions], "left")
            right = np.searchsorted(self.hashes, ngram_hashes[positions], "right")
            candidates = np.stack(
                [
                    text_indices[positions],
                    positions - words.bounds[text_indices[positions]],
                    left,
                    right,
                ]
            )
            for text_idx, position, low, high in candidates.T[left < right].tolist():
                hits[text_idx][low, high].append(position)
        return hits

    def _implied_starts(self, words: np.ndarray, hits: Hits) -> dict[int, set[int]]:
        """Return candidate start positions for items that share enough bigrams with the text."""
        items = np.unique(np.concatenate([self.items[low:high] for low, high in hits]))
        candidate_items = items[
            self._pairs_present(words, items) >= self.pairs_needed[items]
        ]
        starts = defaultdict(set)
        for (low, high), positions in hits.items():
            ngram_indices = low + np.flatnonzero(
                np.isin(self.items[low:high], candidate_items)
            )
            for item, offset in zip(
                self.items[ngram_indices].tolist(), self.offsets[ngram_indices].tolist()
            ):
                starts[item].update(position - offset for position in positions)
        return starts

    def _pairs_present(self, words: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Count how many of each item's bigrams occur in the text."""
        item_starts = self.words.bounds[items]
        bigram_counts = self.words.bounds[items + 1] - item_starts - 1
        item_bigrams = self.pairs[
            np.repeat(item_starts, bigram_counts) + concat_ranges(bigram_counts)
        ]
        # Append a max-value sentinel to keep searchsorted results in bounds.
        text_bigrams = np.append(np.sort(hash_ngrams(words, 2)), ~np.uint64(0))
        is_present = (
            text_bigrams[np.searchsorted(text_bigrams, item_bigrams)] == item_bigrams
        )
        return np.bincount(
            np.repeat(np.arange(len(items)), bigram_counts), is_present, len(items)
        )

    def _verify(self, words: np.ndarray, hits: Hits) -> Iterator[tuple]:
        for item, starts in sorted(self._implied_starts(words, hits).items()):
            pattern = self.words.hashes[slice(*self.words.bounds[item : item + 2])]
            max_edits, passages = int(self.budgets[item]), []
            for low, high in _merge_candidate_windows(
                sorted(starts), len(pattern), max_edits
            ):
                distance, start, end = closest_passage(
                    pattern.tolist(), words[low:high].tolist()
                )
                passages.append((distance, low + start, low + end))
            if min(passages)[0] <= max_edits:
                yield self.ids[item], *min(passages), False
                continue
            num_unmatched, start, end = min(
                _find_longest_exact_match(pattern, words, start) for start in starts
            )
            if end - start >= self.quote_words:
                yield self.ids[item], num_unmatched, start, end, True


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_WORDS,
    quote_words: int = QUOTE_WORDS,
    index_chars: int = MAX_INDEX_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``distance`` and a span per document row and matched item.

    ``benchmark`` must have ``item_id`` and ``text``. Words are runs of letters and digits; case,
    punctuation and whitespace are ignored. ``distance`` is the word-level edit distance of the
    closest passage, and ``start`` and ``end`` are its code point offsets. If no passage is close
    enough but at least ``quote_words`` consecutive words match exactly, the match is ``partial``:
    it spans the first longest such run, and ``distance`` counts the item's words outside that run.

    Null texts are treated as empty. Items shorter than ``min_words`` words would match everywhere
    and are skipped. Items are deduplicated. A benchmark larger than ``index_chars`` characters is
    split into shards of about that size, each requiring one pass over the documents.
    """
    matches_col = temp_column_name()

    def find_matches(index: NgramIndex) -> DataFrame:
        with_matches = apply_text_kernel(
            documents, f"{matches_col} array<{_MATCH_SCHEMA}>", lambda: index.search
        )
        return materialize(with_matches.select("doc_id", inline(matches_col)))

    indexes = _build_indexes(benchmark, error_rate, min_words, quote_words, index_chars)
    return reduce(DataFrame.union, map(find_matches, indexes))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_WORDS,
    quote_words: int = QUOTE_WORDS,
    index_chars: int = MAX_INDEX_CHARS,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, leaving the rest unchanged.

    Rows are filtered map-side, so ids are not used and no document is shuffled.
    """
    matches_col = temp_column_name()

    def drop_matches(df: DataFrame, index: NgramIndex) -> DataFrame:
        with_matches = apply_text_kernel(
            df, f"{matches_col} array<{_MATCH_SCHEMA}>", lambda: index.search
        )
        return with_matches.filter(size(matches_col) == 0).drop(matches_col)

    indexes = _build_indexes(benchmark, error_rate, min_words, quote_words, index_chars)
    clean_documents = drop_matches(documents, next(indexes))
    for index in indexes:
        # Materialize between passes so that no task holds more than one index.
        clean_documents = drop_matches(materialize(clean_documents), index)
    return clean_documents


def _build_indexes(
    benchmark: DataFrame,
    error_rate: float,
    min_words: int,
    quote_words: int,
    index_chars: int,
) -> Iterator[NgramIndex]:
    """Lazily build one or more index shards, each covering about ``index_chars`` characters."""
    if not 0 <= error_rate <= 0.5:
        raise ValueError("error_rate must be between 0 and 0.5.")
    if quote_words < 1:
        raise ValueError("quote_words must be at least 1.")
    items = benchmark.select(
        col("item_id").cast("long"), normalize_text().alias("text")
    ).distinct()
    num_shards = math.ceil(
        (items.agg(F.sum(F.length("text") + 1)).first()[0] or 1) / index_chars
    )
    item_shard = pmod(xxhash64("item_id", "text"), lit(num_shards))
    for shard in range(num_shards):
        shard_items = items.filter(item_shard == shard).toArrow().to_pydict()
        yield NgramIndex(
            shard_items["item_id"],
            shard_items["text"],
            error_rate,
            min_words,
            quote_words,
        )


def _find_longest_exact_match(
    pattern: np.ndarray, words: np.ndarray, start: int
) -> tuple[int, int, int]:
    """Return (unmatched word count, start, end) of the longest match, aligning at ``start``."""
    low = max(0, start)
    high = min(len(words), start + len(pattern))
    mismatches = np.flatnonzero(words[low:high] != pattern[low - start : high - start])
    boundaries = np.concatenate([[low - 1], low + mismatches, [high]])
    longest_idx = np.diff(boundaries).argmax()
    match_start = int(boundaries[longest_idx]) + 1
    match_end = int(boundaries[longest_idx + 1])
    return len(pattern) - (match_end - match_start), match_start, match_end


def _merge_candidate_windows(
    starts: list[int], length: int, max_edits: int
) -> Iterator[tuple[int, int]]:
    """Yield merged word ranges that could contain an item beginning near the sorted ``starts``."""
    low = starts[0] - max_edits
    high = starts[0] + length + max_edits
    for start in starts[1:]:
        if start - max_edits > high:
            yield max(0, low), high
            low = start - max_edits
        high = start + length + max_edits
    yield max(0, low), high
