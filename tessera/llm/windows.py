"""Find where fixed-length windows of a token sequence repeat, without listing them all.

Every window picks an anchor: the short gram inside it whose hash is smallest, the
leftmost on a tie.  Equal windows pick the same gram at the same place in the window.
Neighbouring windows mostly pick the same anchor, so they join into one *span*, and a
span stands for up to ``window - gram + 1`` windows.  Comparing spans by anchor and
content settles nearly all windows; only spans that share an anchor but differ need
their single windows compared.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tessera.llm.tokens import mix, pair


class Spans(NamedTuple):
    """Maximal runs of neighbouring windows with one anchor."""
    start: np.ndarray    # first window's first token, counted over the whole chunk
    count: np.ndarray    # number of windows
    anchor: np.ndarray   # hash of the anchor gram
    content: np.ndarray  # hash of all tokens that the span covers


#: Odd factors, one for each doubling of the length covered.
_FACTORS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def gram_hashes(values: np.ndarray, size: int, covered: int = 1) -> np.ndarray:
    """Hash every run of ``size`` neighbours, given hashes of every ``covered`` neighbours."""
    hashes = values
    while covered < size:
        step = min(covered, size - covered)
        joined = hashes[:-step] * _FACTORS[covered.bit_length()]
        joined += hashes[step:]
        hashes, covered = joined, covered + step
    return hashes


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """The position of the smallest value in every run of ``width`` values.

    Values compare by their upper 32 mixed bits and then by position, so the choice
    depends on the run alone, wherever it stands.
    """
    bits = np.uint64(32)
    low = mix(values)
    low >>= bits
    low <<= bits
    low |= np.arange(len(values), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        low = np.minimum(low[:-step], low[step:])
        covered += step
    low &= (np.uint64(1) << bits) - np.uint64(1)
    return low.view(np.int64)


def find_spans(values: np.ndarray, firsts: np.ndarray, window: int, gram: int
               ) -> tuple[Spans, np.ndarray]:
    """Spans of all windows that lie inside one row, and the hash of every window.

    ``values`` holds well-mixed 64-bit tokens of several rows end to end; row ``i``
    begins at ``firsts[i]`` and ends at ``firsts[i + 1]``.
    """
    none = np.zeros(0, np.int64)
    if len(values) < window:
        return Spans(none, none, none, none), none
    grams = gram_hashes(values, gram)
    hashes = gram_hashes(grams, window, gram)
    picked = _sliding_argmin(grams, window - gram + 1)
    change = np.zeros(len(values) + 1, np.int32)
    long = np.diff(firsts) >= window
    change[firsts[:-1][long]] += 1
    change[firsts[1:][long] - window + 1] -= 1
    inside = np.cumsum(change[:len(hashes)]) > 0
    new = np.ones(len(hashes), bool)
    new[1:] = (picked[1:] != picked[:-1]) | (change[1:len(hashes)] != 0)
    start = np.flatnonzero(new)
    end = np.append(start[1:], len(hashes)) - 1
    start, end = start[inside[start]], end[inside[start]]
    content = pair(mix(hashes[start]), hashes[end])
    return Spans(start, end - start + 1, mix(grams[picked[start]]).view(np.int64),
                 content.view(np.int64)), hashes.view(np.int64)
