"""Vectorized word tokenization and hashing for batches of texts."""

import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from fundlens.runtime import register_module_by_value

register_module_by_value(__name__)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
_CHUNK_CHARS = 1 << 15
_WHITESPACE_PATTERN = re.compile(r"\s")


class WordHashes(NamedTuple):
    """Flattened word hashes, where text ``i`` maps to ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def is_alphanumeric(character: str) -> bool:
    """Return whether the character is a letter, digit or combining mark."""
    return unicodedata.category(character)[0] in "LNM"


def is_visible(character: str) -> bool:
    """Return whether the character is not whitespace."""
    return not character.isspace()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection with pseudorandom output bits."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(n)`` for each n in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def hash_words(
    texts: Sequence[str], is_word_char: Callable[[str], bool] = is_alphanumeric
) -> WordHashes:
    """Hash each run of characters matching ``is_word_char`` to 64 bits, ignoring case."""
    casefolded = [text.casefold() for text in texts]
    hashes = [np.empty(0, np.uint64)]
    positions = [np.empty(0, np.int64)]
    for offset, chunk in _iter_text_chunks("\n".join(casefolded)):
        char_hashes = _hash_characters(chunk, is_word_char)
        starts = _find_word_boundaries(char_hashes)[::2]
        # Compute polynomial hashes across the chunk, then rescale each to its word's start offset.
        sums = np.add.reduceat(
            char_hashes * _powers(GOLDEN_RATIO_64, len(char_hashes)), starts
        )
        hashes.append(
            mix64(sums * _powers(_GOLDEN_RATIO_64_INVERSE, len(char_hashes))[starts])
        )
        positions.append(starts + offset)
    text_starts = np.cumsum([0, *(len(text) + 1 for text in casefolded)])
    return WordHashes(
        np.concatenate(hashes), np.searchsorted(np.concatenate(positions), text_starts)
    )


def word_spans(text: str) -> np.ndarray:
    """Return the start and end offsets, in code points, of each alphanumeric word."""
    boundaries = [
        offset + _find_word_boundaries(_hash_characters(chunk, is_alphanumeric))
        for offset, chunk in _iter_text_chunks(text)
    ]
    return np.concatenate([np.empty(0, np.int64), *boundaries]).reshape(-1, 2)


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return one hash per n-gram of ``length`` words, indexed by start position."""
    count = max(0, len(hashes) - length + 1)
    combined = np.full(count, length, np.uint64)
    for offset in range(length):
        combined = combined * GOLDEN_RATIO_64 + hashes[offset : offset + count]
    return mix64(combined)


def _iter_text_chunks(text: str) -> Iterator[tuple[int, str]]:
    """Split text on whitespace into chunks whose working arrays fit in the CPU cache."""
    start = 0
    while start < len(text):
        match = _WHITESPACE_PATTERN.search(text, start + _CHUNK_CHARS)
        end = match.end() if match else len(text)
        yield start, text[start:end]
        start = end


def _hash_characters(text: str, is_word_char: Callable[[str], bool]) -> np.ndarray:
    """Return a hash for each word character and zero for every other character."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
    counts = np.bincount(code_points)
    word_codes = np.array(
        [code for code in np.flatnonzero(counts) if is_word_char(chr(code))], np.uint64
    )
    lookup_table = np.zeros(len(counts), np.uint64)
    lookup_table[word_codes] = mix64(word_codes + GOLDEN_RATIO_64)
    return lookup_table[code_points]


def _find_word_boundaries(char_hashes: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(char_hashes != 0, prepend=False, append=False))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base))
