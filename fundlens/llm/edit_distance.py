"""Approximate sequence matching using Myers's bit-parallel edit distance algorithm.

See Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching Based on Dynamic
Programming" (1999). Each column of the distance matrix is encoded as two bit vectors. Python
integers have arbitrary precision, so the pattern length is not limited.
"""

from collections.abc import Hashable, Iterable, Iterator, Sequence

from fundlens.runtime import register_module_by_value

register_module_by_value(__name__)


def closest_passage(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the passage in ``text`` closest to ``pattern``.

    Ties are broken by earliest end position, then by shortest length.
    """
    forward_distances = list(_iter_edit_distances(pattern, text, anchored=False))
    distance = min(forward_distances)
    end = forward_distances.index(distance)
    window = text[max(0, end - len(pattern) - distance) : end]
    backward_distances = list(
        _iter_edit_distances(pattern[::-1], reversed(window), anchored=True)
    )
    return distance, end - backward_distances.index(distance), end


def _iter_edit_distances(
    pattern: Sequence[Hashable], text: Iterable[Hashable], anchored: bool
) -> Iterator[int]:
    """Yield the minimum edit distance of a passage ending after 0, 1, 2, ... symbols of the text.

    If ``anchored`` is true, the passage must start at the beginning of the text.
    """
    symbol_masks: dict[Hashable, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    distance = len(pattern)
    last_row_mask = 1 << (distance - 1)
    all_rows_mask = (1 << distance) - 1
    vert_plus, vert_minus = all_rows_mask, 0
    yield distance
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_plus) + vert_plus) ^ vert_plus)
            | match_mask
            | vert_minus
        )
        horiz_plus = vert_minus | ~(diag_zero | vert_plus)
        horiz_minus = vert_plus & diag_zero
        distance += bool(horiz_plus & last_row_mask) - bool(horiz_minus & last_row_mask)
        horiz_plus = horiz_plus << 1 | anchored
        vert_plus = (horiz_minus << 1 | ~(diag_zero | horiz_plus)) & all_rows_mask
        vert_minus = horiz_plus & diag_zero & all_rows_mask
        yield distance
