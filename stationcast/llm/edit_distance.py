"""Exact edit distance between a pattern and its best match in a longer sequence (Myers, 1999)."""

from collections.abc import Hashable, Sequence


def _find_best_match_end(
    pattern: Sequence[Hashable], sequence: Sequence[Hashable]
) -> tuple[int, int]:
    """Return the minimum edit distance and the end offset of the first match with that distance.

    Each column of the dynamic programming table is encoded as two bitmasks: its positive and negative vertical deltas.
    """
    symbol_masks: dict[Hashable, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(sequence, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1 & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


def best_match(
    pattern: Sequence[Hashable], sequence: Sequence[Hashable], max_edits: int
) -> tuple[int, int, int] | None:
    """Return (distance, start, stop) of the best match of ``pattern`` in ``sequence``, or None if over ``max_edits``."""
    distance, stop = _find_best_match_end(pattern, sequence)
    if distance > max_edits:
        return None
    return (
        distance,
        stop - _find_best_match_end(pattern[::-1], sequence[:stop][::-1])[1],
        stop,
    )
