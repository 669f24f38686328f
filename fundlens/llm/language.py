"""Language identification using a byte-level bidirectional recurrent network.

The network predicts language probabilities for every byte, which are mean-pooled over a document's
letter bytes. Texts of any length are processed in full, in batches of overlapping windows, and no
shuffle is needed.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring, xxhash64

from fundlens.llm.recurrent import Network, train
from fundlens.llm.sampling import sample_balanced_classes
from fundlens.llm.texts import temp_column_name, normalize_text, apply_text_kernel
from fundlens.runtime import register_module_by_value

register_module_by_value(__name__)

UNDETERMINED = "und"

# A window labels _CORE bytes and reads _MARGIN more on either side as context.
_CORE, _MARGIN = 232, 12
_WINDOWS_PER_BATCH = 256

_EXCERPT_CHARS = 512
_TRAINING_BYTES, _TRAINING_WINDOWS = 48, 96
_PEAK_LEARNING_RATE = 0.03

_LETTER_PATTERN = r"\p{L}"
# Bytes that carry language signal: ASCII letters and all bytes of non-ASCII characters.
_IS_LETTER = np.array([byte >= 128 or chr(byte).isalpha() for byte in range(256)])


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its languages, in label order."""

    languages: tuple[str, ...]
    network: Network

    def identify(self, texts: Sequence[str]) -> Iterator[tuple[str, float]]:
        """Yield each text's most probable language and its pooled probability."""
        pooled = np.zeros((len(texts), len(self.languages)))
        for text_indices, core_bytes, probabilities in self._label(texts):
            np.add.at(
                pooled,
                text_indices,
                (probabilities * _IS_LETTER[core_bytes]).sum(axis=1).T,
            )
        for scores in pooled:
            if scores.any():
                yield self.languages[scores.argmax()], round(
                    float(scores.max() / scores.sum()), 5
                )
            else:
                yield UNDETERMINED, 0.0

    def segment(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[list[tuple[str, int, int]]]]:
        """Yield each text's runs of same-language letters as (language, start byte, end byte)."""
        labels = [[np.empty(0, np.int16)] for _ in texts]
        for text_indices, core_bytes, probabilities in self._label(texts):
            predictions = np.where(
                _IS_LETTER[core_bytes], probabilities.argmax(axis=0), -1
            ).astype(np.int16)
            for text_idx, window_labels in zip(text_indices, predictions.T):
                labels[text_idx].append(window_labels)
        for byte_labels in map(np.concatenate, labels):
            letter_positions = np.flatnonzero(byte_labels >= 0)
            runs = np.split(
                letter_positions,
                np.flatnonzero(np.diff(byte_labels[letter_positions])) + 1,
            )
            yield (
                [
                    (self.languages[byte_labels[r[0]]], r[0], r[-1] + 1)
                    for r in runs
                    if len(r)
                ],
            )

    def _label(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the text indices, core bytes and probabilities for each batch of windows."""
        valid_indices = [
            idx for idx, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if not valid_indices or not self.languages:
            return
        text_windows = [
            _build_sliding_windows(texts[idx].encode()) for idx in valid_indices
        ]
        windows = np.concatenate(text_windows)
        text_indices = np.repeat(valid_indices, list(map(len, text_windows)))
        core = slice(_MARGIN, -_MARGIN)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            time_major = windows[batch].T
            yield text_indices[batch], time_major[core], self.network.probabilities(
                time_major
            )[:, core]


def fit_language_model(
    labelled: DataFrame,
    max_examples: int = 8000,
    units: int = 8,
    steps: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows with a null language or no letters.

    The network is trained on 512-character excerpts from at most ``max_examples`` documents,
    balanced across languages. Documents and excerpts are sampled by text hash, so the model does
    not depend on ids, row order or partitioning. ``units`` per direction should grow with the
    number of languages. With no training examples, the model labels every text as undetermined.
    """
    text = normalize_text()
    num_offsets = greatest(length(text) - _EXCERPT_CHARS + 1, lit(1))
    excerpt = substring(
        text, (pmod(xxhash64(text), num_offsets) + 1).cast("int"), _EXCERPT_CHARS
    )
    excerpts = labelled.select(
        col("lang").cast("string"), excerpt.alias("text")
    ).filter(col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN))
    examples = sorted(
        sample_balanced_classes(excerpts, "lang", "text", max_examples).collect()
    )
    texts_by_language = {
        lang: [row.text for row in rows]
        for lang, rows in groupby(examples, lambda row: row.lang)
    }
    rng = np.random.default_rng(seed)
    network = Network.random(len(texts_by_language), units, rng)
    if texts_by_language:
        learning_rates = np.linspace(
            _PEAK_LEARNING_RATE, 0, steps, endpoint=False
        ).tolist()
        train(
            network,
            _generate_training_batches(list(texts_by_language.values()), rng),
            learning_rates,
        )
    return LanguageModel(tuple(texts_by_language), network)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, overwriting columns with the same names.

    Only ``text`` is read. A text that is null or has no letters gets ``und`` with score 0. Ties are
    broken by language name.
    """
    return apply_text_kernel(
        documents, "lang_pred string, score double", lambda: model.identify
    )


def detect_language_spans(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``spans``: single-language segments with their start and end offsets in UTF-8 bytes.

    A text that is null or has no letters gets an empty array.
    """
    output_schema = "spans array<struct<lang: string, start: bigint, end: bigint>>"
    return apply_text_kernel(documents, output_schema, lambda: model.segment)


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Return the rows in one of ``languages`` (default: all of the model's languages), unchanged.

    Undetermined texts and those scoring below ``min_score`` are dropped. If the model has no
    languages and ``languages`` is None, only texts without letters are dropped.
    """
    if languages is None and not model.languages:
        return documents.filter(normalize_text().rlike(_LETTER_PATTERN))
    allowed_languages = set(model.languages if languages is None else languages)
    accepted_col = temp_column_name()

    def flag_accepted(texts: list[str]) -> Iterator[tuple[bool]]:
        return (
            (lang in allowed_languages and score >= min_score,)
            for lang, score in model.identify(texts)
        )

    flagged_documents = apply_text_kernel(
        documents, f"{accepted_col} boolean", lambda: flag_accepted
    )
    return flagged_documents.filter(col(accepted_col)).drop(accepted_col)


def _build_sliding_windows(data: bytes) -> np.ndarray:
    """Build overlapping windows whose cores cover the text, padding both ends with spaces."""
    padded = b" " * _MARGIN + data + b" " * (-len(data) % _CORE + _MARGIN)
    return sliding_window_view(np.frombuffer(padded, np.uint8), _CORE + 2 * _MARGIN)[
        ::_CORE
    ]


def _generate_training_batches(
    excerpts: Sequence[Sequence[str]], rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of random windows indefinitely, sampling languages uniformly.

    For augmentation, every eighth excerpt is also included in uppercase. A quarter of the windows
    switch language partway through, so the network learns per-position labels, and another quarter
    are truncated to simulate short texts.
    """
    streams = [
        " ".join([*texts, *map(str.upper, texts[::8]), ""]).encode()
        for texts in excerpts
    ]
    data = np.frombuffer(b"".join(streams), np.uint8)
    sizes = np.array(list(map(len, streams)))
    starts = np.cumsum(sizes) - sizes
    timesteps = np.arange(_TRAINING_BYTES)[:, None]
    while True:
        first_lang, second_lang = rng.integers(
            len(streams), size=(2, _TRAINING_WINDOWS)
        )
        augmentation = rng.integers(4, size=_TRAINING_WINDOWS)
        is_after_split = timesteps >= rng.integers(
            4, _TRAINING_BYTES, size=_TRAINING_WINDOWS
        )
        labels = np.where(is_after_split & (augmentation == 0), second_lang, first_lang)
        positions = timesteps + rng.integers(len(data), size=_TRAINING_WINDOWS)
        windows = data[starts[labels] + positions % sizes[labels]]
        windows[is_after_split & (augmentation == 1)] = ord(" ")
        letter_mask = _IS_LETTER[windows]
        yield windows, labels, letter_mask / max(1, letter_mask.sum())
