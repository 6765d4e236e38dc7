"""Edit distance threshold checks using banded alignment."""

from collections import Counter

import numpy as np

_FIRST_BAND = 64
_STRIPE = 512


def within_distance(first: np.ndarray, second: np.ndarray, limit: int) -> bool:
    """Check whether the Levenshtein distance between two sequences is at most ``limit``.

    The result is exact. Near-duplicates align close to the diagonal, so the search starts with a
    narrow band and widens it only up to the maximum diagonal offset that ``limit`` allows.
    """
    shorter, longer = sorted((first, second), key=len)
    for _ in ("start", "end"):
        prefix_len = np.append(shorter != longer[: len(shorter)], True).argmax()
        shorter = shorter[prefix_len:][::-1]
        longer = longer[prefix_len:][::-1]
    if len(longer) <= limit:
        return True
    columns, rows = shorter.tolist(), longer.tolist()
    if (Counter(rows) - Counter(columns)).total() > limit:
        return False

    band = len(rows) - len(columns) + _FIRST_BAND
    while banded_edit_distance(rows, columns, min(band, limit)) > limit:
        if band >= limit:
            return False
        band *= 4
    return True


def banded_edit_distance(rows: list[int], columns: list[int], band: int) -> int:
    """Return the edit distance if it is at most ``band``, otherwise an upper bound.

    Uses Myers' bit-vector algorithm: ``vp`` and ``vn`` mark the rows with a vertical delta of +1
    and -1 in the current column of the DP matrix. Only rows within ``band`` of the current stripe
    of columns are tracked, and ``top_score`` is the matrix value just above the first tracked row.
    """
    vp = vn = top = bottom = top_score = 0
    for start in range(0, len(columns), _STRIPE):
        stripe = columns[start : start + _STRIPE]
        num_added = min(len(rows), start + len(stripe) + band) - bottom
        vp |= _bit_mask(num_added) << (bottom - top)
        bottom += num_added
        shift = min(bottom, max(0, start - band)) - top
        top_score += (vp & _bit_mask(shift)).bit_count() - (
            vn & _bit_mask(shift)
        ).bit_count()
        vp = vp >> shift
        vn = vn >> shift
        top = top + shift

        band_mask = _bit_mask(bottom - top)
        match_masks = dict.fromkeys(stripe, 0)
        for row, symbol in enumerate(rows[top:bottom]):
            if symbol in match_masks:
                match_masks[symbol] |= 1 << row
        for symbol in stripe:
            match_mask = match_masks[symbol]
            d0 = ((match_mask & vp) + vp ^ vp) | match_mask | vn
            hp = (vn | ~(d0 | vp)) << 1 | 1
            hn = (vp & d0) << 1
            vp = (hn | ~(d0 | hp)) & band_mask
            vn = hp & d0 & band_mask
        top_score += len(stripe)
    return top_score + vp.bit_count() - vn.bit_count() + len(rows) - bottom


def _bit_mask(num_bits: int) -> int:
    return (1 << num_bits) - 1
