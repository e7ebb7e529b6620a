"""Fast similarity sketches of word-shingle sets.

A sketch has a fixed number of coordinates.  Every round hashes each element into one
coordinate, and smaller rounds win; the second half of the rounds gives each
coordinate a turn with all elements, so every coordinate of a non-empty set fills.
Two sets agree in a coordinate with the probability of their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from ledgerloom.llm.words import mix64

BANDS = 32
BAND_ROWS = 5
COORDINATES = BANDS * BAND_ROWS
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def sketch_sets(owner: np.ndarray, elements: np.ndarray, n_sets: int,
                coordinates: int = COORDINATES) -> np.ndarray:
    """Sketch ``n_sets`` sets given as (owner, element) pairs; empty sets stay ``EMPTY``."""
    flat = np.full(n_sets * coordinates, EMPTY)
    filled = flat.reshape(n_sets, coordinates)
    for turn in range(2 * coordinates):
        if not len(owner):
            break
        hashed = mix64(elements + np.uint64((turn + 1) * 0x632BE59BD9B4E019 & (1 << 64) - 1))
        value = (hashed >> np.uint64(10)) | np.uint64(turn << 54)
        if turn < coordinates:
            place = ((hashed & np.uint64(0xFFFFFFFF)) * np.uint64(coordinates) >> np.uint64(32))
            place = place.astype(np.int64)
        else:
            place = turn - coordinates
        np.minimum.at(flat, owner * coordinates + place, value)
        open_sets = (filled == EMPTY).any(axis=1)
        still = open_sets[owner]
        if not still.all():
            owner, elements = owner[still], elements[still]
    return filled


def band_keys(sketches: np.ndarray, rows: int = BAND_ROWS) -> np.ndarray:
    """One hash per band of ``rows`` coordinates; the band's number is part of it."""
    n, coordinates = sketches.shape
    bands = sketches.reshape(n, coordinates // rows, rows)
    keys = np.broadcast_to(np.arange(coordinates // rows, dtype=np.uint64), bands.shape[:2]).copy()
    for k in range(rows):
        keys = mix64(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
    return keys
