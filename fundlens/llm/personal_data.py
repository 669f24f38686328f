"""Pseudonymise text by replacing personal data (PII) with realistic surrogates.

A surrogate preserves the type, format and script of the original, and the gender of a given name.
It is generated by a keyed permutation with no fixed points. The mapping is therefore consistent and
one-to-one across the corpus, without a shuffle or lookup table.

Within a document, each surrogate is checked against the original values, the other surrogates and
the capitalised words. On a collision, it is regenerated for that document only. Distinct entities
therefore stay distinct, and all mentions of an entity get the same surrogate regardless of spacing
or case.
"""

import re
from collections.abc import Callable, Iterator, Mapping
from itertools import count
from typing import NamedTuple

import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from fundlens.llm.names import SURNAME_SUFFIXES, GIVEN_NAMES, TITLES
from fundlens.llm.surrogates import Cipher
from fundlens.llm.texts import temp_column_name, apply_text_kernel
from fundlens.runtime import register_module_by_value

register_module_by_value(__name__)

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

# Patterns for numeric identifiers, by kind. If two match at the same offset, the first listed wins.
_NUMBER_FORMATS = {
    "ip_address": rf"(?<!\d\.){_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}(?!\.\d)",
    "card": r"(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    "national_id": r"\d{3}-\d\d-\d{4}|[A-Z]{5}\d{4}[A-Z]",
    "phone": r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
    r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){7,12}",
    "bank_account": r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
}
_NUMBER_PATTERN = re.compile(
    r"(?=[A-Z\d(+])(?<![A-Za-z\d])(?:{})(?![A-Za-z\d])".format(
        "|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _NUMBER_FORMATS.items())
    ),
    re.ASCII,
)
_DIGIT_PATTERN = re.compile("[0-9]")
_EMAIL_PATTERN = re.compile(r"\b[\w.+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24}")
_COUNTRY_CODE_PATTERN = re.compile(r"\+(?:\d{1,3}\b|[17]|\d\d)")
_NAME_WORD_PATTERN = regex.compile(r"\p{Lu}[\p{L}\p{M}]{1,39}|[ऀ-ॣ]{2,40}")
_NAME_SEPARATOR_PATTERN = re.compile(r" (?:\w\. )?|-")
_MAX_NAME_WORDS = 3

# Lengthen the surrogate after this many collisions, so that an unused value always exists.
_ATTEMPTS_PER_LENGTH = 32


class Mention(NamedTuple):
    """A span of personal data, with offsets in code points."""

    start: int
    end: int
    kind: str


class Pseudonymiser:
    """Detects and replaces personal data in one text at a time."""

    def __init__(self, key: bytes, given_names: Mapping[object, str] = GIVEN_NAMES):
        self.cipher = Cipher(key)
        name_lists = [names.lower().split() for names in given_names.values()]
        self.namesakes = {name: names for names in name_lists for name in names}
        self.titles = set(TITLES.split())

    def rewrite(self, text: str) -> tuple[str, list[tuple[str, int, int]]]:
        """Return the pseudonymised text and the ``(kind, start, end)`` of each surrogate in it."""
        mentions = self.detect(text)
        if not mentions:
            return text, []
        parsed = [
            _canonicalise_mention(text[start:end], kind)
            for start, end, kind in mentions
        ]
        used = {canonical for canonical, _ in parsed} | set(
            map(str.lower, _NAME_WORD_PATTERN.findall(text))
        )
        surrogates: dict[tuple[str, str], str] = {}
        parts = []
        entities = []
        read_pos = 0
        write_pos = 0
        for (start, end, kind), (canonical, render) in zip(mentions, parsed):
            if (kind, canonical) not in surrogates:
                candidates = (
                    self._draw(kind, canonical, attempt) for attempt in count()
                )
                surrogates[kind, canonical] = next(
                    c for c in candidates if c not in used
                )
                used.add(surrogates[kind, canonical])
            surrogate = render(surrogates[kind, canonical])
            write_pos += start - read_pos
            entities.append((kind, write_pos, write_pos + len(surrogate)))
            parts += [text[read_pos:start], surrogate]
            read_pos = end
            write_pos = write_pos + len(surrogate)
        return "".join([*parts, text[read_pos:]]), entities

    def detect(self, text: str) -> list[Mention]:
        """Return mentions in text order. On overlap, keep the earliest, then the longest."""
        candidates = list(self._names(text))
        if "@" in text:
            candidates += [
                Mention(*match.span(), "email")
                for match in _EMAIL_PATTERN.finditer(text)
            ]
        if _DIGIT_PATTERN.search(text):
            candidates += [
                Mention(*match.span(), match.lastgroup)
                for match in _NUMBER_PATTERN.finditer(text)
            ]
        mentions: list[Mention] = []
        for mention in sorted(
            candidates, key=lambda mention: (mention.start, -mention.end)
        ):
            if not mentions or mention.start >= mentions[-1].end:
                mentions.append(mention)
        return mentions

    def _names(self, text: str) -> Iterator[Mention]:
        """Find names starting with a title or known given name; yield every use of their words."""
        words = list(_NAME_WORD_PATTERN.finditer(text))
        name_words, remaining = set(), 0
        for word, next_word in zip(words, words[1:]):
            separator = text[word.end() : next_word.start()]
            if word[0] in self.titles:
                remaining = _MAX_NAME_WORDS
                separator = separator.removeprefix(".")
            elif word[0].lower() in self.namesakes:
                # In caseless scripts, only the next word can be assumed to be the surname.
                remaining = _MAX_NAME_WORDS - 1 if word[0][0].isupper() else 1
            if remaining and _NAME_SEPARATOR_PATTERN.fullmatch(separator):
                name_words.update(
                    w.lower() for w in {word[0], next_word[0]} - self.titles
                )
                remaining -= 1
            else:
                remaining = 0
        for word in words if name_words else ():
            if (name := word[0].lower()) in name_words:
                yield Mention(
                    *word.span(), "given_name" if name in self.namesakes else "name"
                )

    def _draw(self, kind: str, canonical: str, attempt: int) -> str:
        cipher = self.cipher.derive(kind, attempt)
        padding = attempt // _ATTEMPTS_PER_LENGTH
        if kind == "given_name":
            options = self.namesakes[canonical]
            return "-".join(
                cipher.derive(n).choice(canonical, options) for n in range(padding + 1)
            )
        if kind == "name":
            suffix = next(filter(canonical[1:].endswith, SURNAME_SUFFIXES.split()), "")
            stem = canonical.removesuffix(suffix)
            return cipher.string(stem + stem[0] * padding) + suffix
        if kind == "card":
            return cipher.card_number(canonical)
        if kind == "bank_account":
            return cipher.bank_account(canonical)
        if kind == "ip_address" and padding:
            return cipher.derive(canonical).ip_address("255.255.255.255")
        if kind == "ip_address":
            return cipher.ip_address(canonical)
        return cipher.string("0" * padding + canonical)


def replace_personal_data(
    documents: DataFrame, key: bytes, given_names: Mapping[object, str] = GIVEN_NAMES
) -> DataFrame:
    """Pseudonymise ``text``, listing each surrogate's kind, start and end in ``entities``.

    Replaces person names, email and IP addresses, and phone, card, bank account and national id
    numbers. Keep ``key`` secret: anyone who has it can test guesses of the original values.

    Returns one row per input row. Null texts and texts without personal data are unchanged and have
    no entities. Other columns pass through, except for an existing ``entities`` column.
    """
    if not key:
        raise ValueError("A key is needed.")
    pseudonymiser = Pseudonymiser(key, given_names)
    rewritten_col = temp_column_name()

    def rewrite_batch(texts: list[str]) -> Iterator[tuple]:
        for text, entities in map(pseudonymiser.rewrite, texts):
            yield text if entities else None, entities

    schema = f"{rewritten_col} string, entities array<struct<kind: string, start: int, end: int>>"
    replaced = apply_text_kernel(documents, schema, lambda: rewrite_batch)
    return replaced.withColumn("text", coalesce(rewritten_col, "text")).drop(
        rewritten_col
    )


def _canonicalise_mention(raw: str, kind: str) -> tuple[str, Callable[[str], str]]:
    """Return a mention's canonical form and a function that applies its format to a surrogate."""
    if kind == "ip_address":
        return raw, str
    if kind in ("given_name", "name"):
        return raw.lower(), str.upper if raw.isupper() else str.title
    # Phone country codes and email top-level domains reveal little, so they are preserved.
    country_code = _COUNTRY_CODE_PATTERN.match(raw)
    start = country_code.end() if country_code and kind == "phone" else 0
    end = raw.rindex(".") if kind == "email" else len(raw)
    positions = [pos for pos in range(start, end) if raw[pos].isalnum()] or [start]

    def render(surrogate: str) -> str:
        characters = list(raw)
        prefix_len = len(surrogate) - len(positions) + 1
        for pos, replacement in zip(
            positions, [surrogate[:prefix_len], *surrogate[prefix_len:]]
        ):
            characters[pos] = replacement.upper() if raw[pos].isupper() else replacement
        return "".join(characters)

    return "".join(raw[pos].lower()[0] for pos in positions), render
