"""Keyed, one-to-one surrogate values that preserve the input's format and Unicode script."""

import hmac
import math
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import shake_256

from fundlens.runtime import register_module_by_value

register_module_by_value(__name__)

# Substitution alphabets: digits, then vowels and consonants grouped by script.
_ALPHABETS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëìíîïòóôöùúûü",
    "аеёиоуыэюя",
    "бвгджзйклмнпрстфхцчшщ",
    "ъь",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)
_ALPHABET_BY_CHAR = {
    character: alphabet for alphabet in _ALPHABETS for character in alphabet
}
_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class Cipher:
    """A format-preserving cipher: each secret ``key`` defines permutations with no fixed points."""

    key: bytes

    def derive(self, *context: object) -> "Cipher":
        """Derive an independent cipher for the given context."""
        return Cipher(hmac.digest(self.key, repr(context).encode(), "sha256"))

    def number(self, value: int, limit: int) -> int:
        """Return the successor of ``value`` in a keyed cyclic permutation of ``range(limit)``."""
        position = self._shuffle(value, limit)
        return self._shuffle((position + 1) % limit, limit, undo=True)

    def string(self, text: str) -> str:
        """Encrypt a lowercase string, preserving each character's class, such as digit or vowel."""
        alphabets = list(map(_get_alphabet, text))
        value = 0
        for character, alphabet in zip(text, alphabets):
            value = value * len(alphabet) + alphabet.index(character)
        value = self.number(value, math.prod(map(len, alphabets)))
        result = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            result.append(alphabet[index])
        return "".join(reversed(result))

    def choice(self, value: str, options: Sequence[str]) -> str:
        """Map ``value`` to its surrogate under a keyed permutation of ``options``."""
        return options[self.number(options.index(value), len(options))]

    def card_number(self, digits: str) -> str:
        """Encrypt a card number, preserving its network digit and Luhn checksum validity."""
        payload = digits[0] + self.string(digits[1:-1])
        return payload + str((luhn_residue(digits) - luhn_residue(payload + "0")) % 10)

    def bank_account(self, iban: str) -> str:
        """Encrypt an IBAN, preserving the country code and recomputing the check digits."""
        country, account = iban[:2], self.string(iban[4:])
        return f"{country}{98 - iban_residue(f'{country}00{account}'):02d}{account}"

    def ip_address(self, address: str) -> str:
        """Map an IPv4 address to another valid address, preserving each octet's digit count."""
        octets, cipher = [], self
        for octet in map(int, address.split(".")):
            low, high = (
                (0, 10) if octet < 10 else (10, 100) if octet < 100 else (100, 256)
            )
            octets.append(str(low + cipher.number(octet - low, high - low)))
            cipher = cipher.derive(octet)
        return ".".join(octets)

    def _shuffle(self, value: int, limit: int, undo: bool = False) -> int:
        """Permute ``range(limit)`` using a Feistel network with cycle walking."""
        base = math.isqrt(limit - 1) + 1
        n_bytes = base.bit_length() // 8 + 8

        def round_function(round_index: int, half: int) -> int:
            message = self.key + bytes([round_index]) + half.to_bytes(n_bytes, "big")
            return int.from_bytes(shake_256(message).digest(n_bytes), "big")

        while True:
            high, low = divmod(value, base)
            if undo:
                for round_index in reversed(range(_FEISTEL_ROUNDS)):
                    high, low = (low - round_function(round_index, high)) % base, high
            else:
                for round_index in range(_FEISTEL_ROUNDS):
                    high, low = low, (high + round_function(round_index, low)) % base
            value = high * base + low
            if value < limit:
                return value


def luhn_residue(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid payment card number."""
    values = [int(digit) << (index % 2) for index, digit in enumerate(reversed(digits))]
    return sum(value // 10 + value % 10 for value in values) % 10


def iban_residue(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _get_alphabet(character: str) -> str:
    """Return the predefined alphabet, or nearby code points of the same script and category."""
    if character in _ALPHABET_BY_CHAR:
        return _ALPHABET_BY_CHAR[character]

    def get_category_and_script(char: str) -> tuple[str, str]:
        return unicodedata.category(char), unicodedata.name(char, "").partition(" ")[0]

    block_start = ord(character) // 128 * 128
    return "".join(
        candidate
        for candidate in map(chr, range(block_start, block_start + 128))
        if candidate not in _ALPHABET_BY_CHAR
        and get_category_and_script(candidate) == get_category_and_script(character)
    )
