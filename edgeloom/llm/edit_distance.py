"""Approximate substring search with bit vectors (Myers, 1999).

Each column of the edit-distance matrix is encoded as two bit vectors, marking the rows with a vertical delta of +1
and of -1.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

WORD_BITS = 64


def character_masks(pattern: str) -> dict[str, int]:
    """Map each character to a bitmask of its positions in the pattern."""
    masks: dict[str, int] = {}
    for position, character in enumerate(pattern):
        masks[character] = masks.get(character, 0) | 1 << position
    return masks


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between a non-empty pattern and any substring of the text."""
    masks = character_masks(pattern)
    last_row = len(pattern) - 1
    full_mask = (1 << len(pattern)) - 1
    vertical_pos, vertical_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for character in text:
        vertical_pos, vertical_neg, horizontal_pos, horizontal_neg = _next_column(
            vertical_pos, vertical_neg, masks.get(character, 0)
        )
        vertical_pos &= full_mask
        distance += (horizontal_pos >> last_row & 1) - (horizontal_neg >> last_row & 1)
        if distance < min_distance:
            min_distance = distance
            if not min_distance:
                break
    return min_distance


def substring_distances(
    lengths: np.ndarray, columns: Iterable[np.ndarray]
) -> np.ndarray:
    """Compute a vectorized :func:`substring_distance` for patterns of up to 64 characters, each against its own text.

    ``columns`` yields one array per text position, holding each pattern's mask for its text's character there.
    """
    last_row = (lengths - 1).astype(np.uint64)
    vertical_neg = np.zeros(len(lengths), np.uint64)
    vertical_pos = ~vertical_neg
    distance = lengths.astype(np.uint64)
    min_distance = distance.copy()
    for match_mask in columns:
        vertical_pos, vertical_neg, horizontal_pos, horizontal_neg = _next_column(
            vertical_pos, vertical_neg, match_mask
        )
        distance += horizontal_pos >> last_row & 1
        distance -= horizontal_neg >> last_row & 1
        np.minimum(min_distance, distance, out=min_distance)
    return min_distance.astype(np.int64)


def _next_column(vertical_pos, vertical_neg, match_mask):
    """Return the next column's vertical and horizontal delta vectors. Accepts integers or integer arrays."""
    diagonal_zero = (
        (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
        | match_mask
        | vertical_neg
    )
    horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
    horizontal_neg = vertical_pos & diagonal_zero
    shifted_pos = horizontal_pos << 1
    return (
        horizontal_neg << 1 | ~(diagonal_zero | shifted_pos),
        shifted_pos & diagonal_zero,
        horizontal_pos,
        horizontal_neg,
    )
