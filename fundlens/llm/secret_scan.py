"""Incremental secret scanning across all file versions, backed by a ledger of past scans.

Each text is a content-addressed *blob*. The ledger records which rule versions have been applied to
each blob and what they matched. A run scans only the (blob, rule version) pairs missing from the
ledger, so unchanged, copied or reverted files are not rescanned, and changing a rule reruns only
that rule. The ledger stores offsets, never the secrets themselves.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    flatten,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    udf,
    when,
)

from fundlens.llm.content_store import ContentStore, content_digest
from fundlens.llm.key_filter import split_by_bloom_filter
from fundlens.llm.texts import limit_arrow_batch_size, temp_column_name, normalize_text
from fundlens.operators.joins import join_aggregate
from fundlens.runtime import materialize, register_module_by_value

register_module_by_value(__name__)


@dataclass(frozen=True)
class Rule:
    """A detection rule that flags capture ``group`` of ``pattern`` if it meets ``min_length``."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule that changes whenever any field changes."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the span of each secret among the leftmost, non-overlapping matches."""
        return (match.span(self.group) for match in self._matches(text))

    def _matches(self, text: str) -> Iterator[re.Match]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if match.end(self.group) - match.start(self.group) >= self.min_length:
                yield match


class WholeMatchRule(Rule):
    """A detection rule that flags the full match if its ``group`` meets ``min_length``."""

    @property
    def version(self) -> str:
        """The base rule's version plus a suffix, so the ledger never mixes their spans."""
        return f"{super().version}w"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the full span of each leftmost, non-overlapping match containing a secret."""
        return (match.span() for match in self._matches(text))


_ASSIGNMENT_PREFIX_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
)
_VALUE_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"

# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        f"(?i){_ASSIGNMENT_PREFIX_PATTERN}({_VALUE_CHAR_PATTERN}+)",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# Publicly documented credential formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]+"
        r"-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]+:([^\s/@]+)@", group=1, min_length=4),
    Rule("bearer", r"Bearer +([\w.~+/-]+=*)", group=1, min_length=20),
    Rule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES

# Reports flag the full assignment, including the name, whereas redaction masks only the value.
REPORT_RULES = tuple(
    WholeMatchRule(*astuple(rule)) if rule.kind == "assign" else rule
    for rule in DEFAULT_RULES
)

_HITS_SCHEMA = "array<struct<rule: string, start: int, end: int>>"
_LEDGER_SCHEMA = f"digest binary, rules array<string>, hits {_HITS_SCHEMA}"


def scan_secrets(
    file_versions: DataFrame, ledger_dir: str, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Replace the ``text`` column with ``findings``, skipping scans already in the ledger.

    Other columns, such as the path and revision that identify the text's source, pass through.
    Each finding has a ``kind``, a ``start`` and an exclusive ``end``, in code points. Findings are
    sorted by start, then by rule order; findings from different rules may overlap. Each input row
    produces one output row. Null or empty text has no findings.
    """
    digest_col = temp_column_name()
    hashed_df = materialize(
        file_versions.withColumn(digest_col, content_digest()).drop("text", "findings")
    )
    digests_df = hashed_df.select(col(digest_col).alias("digest"))
    findings_df = _refresh_findings(
        file_versions, digests_df, ledger_dir, rules
    ).withColumnRenamed("digest", digest_col)
    joined_df = join_aggregate(hashed_df, findings_df, digest_col, "left")
    return joined_df.withColumn("findings", coalesce("findings", array())).drop(
        digest_col
    )


def redact_secrets(
    documents: DataFrame,
    ledger_dir: str,
    rules: Sequence[Rule] = DEFAULT_RULES,
    placeholder: str = "<SECRET>",
) -> DataFrame:
    """Replace each contiguous span of secrets in ``text`` with ``placeholder``.

    All rows and columns are preserved, and texts without secrets, including nulls, are unchanged.
    If there is an ``n_chars`` column, it is recomputed for redacted rows.
    """
    digest_col = temp_column_name()
    findings_col = temp_column_name()
    digests_df = documents.select(content_digest().alias("digest"))
    findings_df = materialize(
        _refresh_findings(documents, digests_df, ledger_dir, rules)
    ).toDF(digest_col, findings_col)
    candidates_df, clean_df = split_by_bloom_filter(
        documents.withColumn(digest_col, content_digest()), findings_df, digest_col
    )
    redacted_text = coalesce(
        _redact_text(normalize_text(), col(findings_col), placeholder), "text"
    )
    redacted_df = candidates_df.join(findings_df, digest_col, "left").withColumn(
        "text", redacted_text
    )
    if "n_chars" in documents.columns:
        length = when(col(findings_col).isNotNull(), F.length("text"))
        redacted_df = redacted_df.withColumn(
            "n_chars",
            coalesce(length.cast(documents.schema["n_chars"].dataType), "n_chars"),
        )
    return clean_df.drop(digest_col).union(redacted_df.drop(digest_col, findings_col))


def _refresh_findings(
    documents: DataFrame, digests_df: DataFrame, ledger_dir: str, rules: Sequence[Rule]
) -> DataFrame:
    """Update the ledger and return ``findings`` for each ``digest`` that has any."""
    if not rules:
        raise ValueError("At least one rule is needed.")
    limit_arrow_batch_size(documents.sparkSession)
    ledger = ContentStore(documents.sparkSession, ledger_dir, _LEDGER_SCHEMA)
    _scan_unseen_pairs(documents, digests_df, ledger, rules)

    active_versions = lit([rule.version for rule in rules])
    kinds = lit([rule.kind for rule in rules])

    def to_sort_key(hit: Column) -> Column:
        rule_position = array_position(active_versions, hit["rule"]).cast("int")
        return struct(
            hit["start"].alias("start"),
            rule_position.alias("place"),
            hit["end"].alias("end"),
        )

    def to_finding(hit: Column) -> Column:
        kind = element_at(kinds, hit["place"])
        return struct(
            kind.alias("kind"), hit["start"].alias("start"), hit["end"].alias("end")
        )

    # A blob has one ledger entry per run that added new rules, so the collected arrays stay small.
    hits = transform(flatten(collect_set("hits")), to_sort_key)
    active_hits = _deduplicate_sorted(
        sort_array(F.filter(hits, lambda hit: hit["place"] > 0))
    )
    return (
        ledger.entries()
        .filter(arrays_overlap("hits.rule", active_versions))
        .groupBy("digest")
        .agg(transform(active_hits, to_finding).alias("findings"))
    )


def _scan_unseen_pairs(
    documents: DataFrame,
    digests_df: DataFrame,
    ledger: ContentStore,
    rules: Sequence[Rule],
) -> None:
    rules_by_version = {rule.version: rule for rule in rules}

    @udf(returnType=_HITS_SCHEMA, useArrow=True)
    def scan(text, rule_versions):
        return [
            (version, *span)
            for version in rule_versions
            for span in rules_by_version[version].spans(text)
        ]

    def build_ledger_entries(pending_df: DataFrame) -> DataFrame:
        return pending_df.select("digest", "task", scan("text", "task")).toDF(
            "digest", "rules", "hits"
        )

    applied_rules_df = (
        ledger.entries()
        .groupBy("digest")
        .agg(flatten(collect_set("rules")).alias("met"))
    )
    pending_rules = array_except(lit(list(rules_by_version)), coalesce("met", array()))
    tasks_df = (
        digests_df.groupBy("digest")
        .agg(count("*").alias("n_rows"))
        .join(applied_rules_df, "digest", "left")
        .select(
            "digest",
            "n_rows",
            when(size(pending_rules) > 0, pending_rules).alias("task"),
        )
    )
    ledger.complete(documents, materialize(tasks_df), build_ledger_entries)


def _deduplicate_sorted(sorted_array: Column) -> Column:
    """Deduplicate a sorted array in linear time; ``array_distinct`` is quadratic for structs."""

    def drop_adjacent_duplicates(items: Column) -> Column:
        return F.filter(
            items, lambda item, index: ~item.eqNullSafe(get(items, index - 1))
        )

    return transform(array(sorted_array), drop_adjacent_duplicates)[0]


def _redact_text(text: Column, findings: Column, placeholder: str) -> Column:
    """Replace the merged finding spans with ``placeholder``, or return null if there are none."""

    @udf(returnType="string", useArrow=True)
    def redact_spans(content, starts, ends):
        if starts is None:
            return None
        segments, cursor = [], 0
        for start, end in zip(starts, ends):
            if start > cursor or not segments:
                segments.append(content[cursor:start])
            cursor = max(cursor, end)
        return placeholder.join([*segments, content[cursor:]])

    return redact_spans(text, findings["start"], findings["end"])
