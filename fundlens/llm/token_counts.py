"""Token counts cached by digest, so each distinct text is encoded only once per tokenizer."""

import hashlib
import os
from dataclasses import dataclass
from importlib import metadata
from pathlib import Path

import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, when

from fundlens.errors import ConfigurationError
from fundlens.llm.content_store import ContentStore, content_digest
from fundlens.llm.texts import (
    TextKernel,
    temp_column_name,
    normalize_text,
    apply_text_kernel,
)
from fundlens.operators.joins import join_aggregate
from fundlens.runtime import materialize, register_module_by_value
from fundlens.sources import storage

register_module_by_value(__name__)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
_LIBRARY_BY_SUFFIX = {".json": "tokenizers", ".model": "sentencepiece"}


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer file's content, which is sent to the executors, and the library that loads it."""

    library: str
    content: bytes

    def version(self) -> str:
        """Hash everything that affects token counts: the file, library name and library version."""
        header = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(header.encode() + self.content).hexdigest()

    def counter(self) -> TextKernel:
        """Build a kernel that counts tokens without added special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: [(len(processor.encode(text)),) for text in texts]
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            (len(tokenizer.encode(text, add_special_tokens=False)),) for text in texts
        ]


def load_tokenizer_file(file_name: str, directory: str | None = None) -> TokenizerFile:
    """Read a ``.json`` or ``.model`` tokenizer; ``directory`` defaults to ``$TOKENIZER_DIR``."""
    path = Path(directory or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), file_name)
    if path.suffix not in _LIBRARY_BY_SUFFIX or not path.is_file():
        raise ConfigurationError(
            f"{path} is no .json or .model file; check {TOKENIZER_DIR_ENV_VAR}."
        )
    return TokenizerFile(_LIBRARY_BY_SUFFIX[path.suffix], path.read_bytes())


def count_tokens(
    documents: DataFrame, tokenizer: TokenizerFile, cache_dir: str
) -> DataFrame:
    """Replace the ``text`` column with ``n_bytes`` (UTF-8) and ``n_tokens``.

    Rows are joined on content digest to the counts cached in ``cache_dir`` for this tokenizer
    version. Only distinct cache misses are encoded, each without splitting, and appended to the
    cache. Normalization is limited to changes that cannot affect a count: null becomes the empty
    string, which has 0 tokens, and invalid UTF-8 becomes U+FFFD.

    Each input row produces one output row, including duplicates. Other columns pass through unless
    their names collide with an output column.
    """
    spark = documents.sparkSession
    digest_col = temp_column_name()
    cache = ContentStore(
        spark,
        storage.join(cache_dir, tokenizer.version()),
        "digest binary, n_tokens bigint",
    )
    derived_cols = {
        digest_col: content_digest(),
        "n_bytes": octet_length(normalize_text()).cast("long"),
    }
    hashed_df = materialize(
        documents.withColumns(derived_cols).drop("text", "n_tokens")
    )

    def read_cached_counts() -> DataFrame:
        return (
            cache.entries().groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
        )

    def compute_counts(cache_misses_df: DataFrame) -> DataFrame:
        new_counts_df = apply_text_kernel(
            cache_misses_df, "n_tokens bigint", tokenizer.counter
        )
        return new_counts_df.select("digest", "n_tokens")

    tasks_df = (
        hashed_df.groupBy(col(digest_col).alias("digest"))
        .agg(count("*").alias("n_rows"))
        .join(read_cached_counts(), "digest", "left")
        .select(
            "digest", "n_rows", when(col("n_tokens").isNull(), "encode").alias("task")
        )
    )
    cache.complete(documents, materialize(tasks_df), compute_counts)

    counts_df = read_cached_counts().withColumnRenamed("digest", digest_col)
    return join_aggregate(hashed_df, counts_df, digest_col, "left").drop(digest_col)
