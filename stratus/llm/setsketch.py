"""SetSketch registers of sets of 64-bit hashes.

Every element sends points to the registers as a Poisson process that its hash
alone decides; a register keeps the smallest value that reached it, on an
exponential scale. Sketches of two sets merge by taking the larger registers,
and equal registers get likelier as the sets overlap more.
"""

from __future__ import annotations

import numpy as np

from stratus.llm.text import mix

REGISTERS = 256
BASE = 1.001
_SCALE = 20.0
_STEP = 0xD1342543DE82EF95
_CHUNK = 400_000


def _minima(elements: np.ndarray, owner: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """The smallest point of each register of each set, infinite where none lies below the set's limit."""
    minima = np.full(len(limits) * REGISTERS, np.inf)
    value, step = np.zeros(len(elements)), 0
    while len(elements):
        step = (step + _STEP) % 2**64
        drawn = mix(elements + np.uint64(step))
        value = value - np.log(((drawn >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / REGISTERS
        near = value < limits[owner]
        elements, owner, value = elements[near], owner[near], value[near]
        np.minimum.at(minima, owner * REGISTERS + (drawn[near] & np.uint64(REGISTERS - 1)).astype(np.int64), value)
    return minima.reshape(-1, REGISTERS)


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """The registers of each set, one row for each; those of an empty set are all 0."""
    registers = np.zeros((len(sets), REGISTERS), np.uint16)
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    waiting, spread = np.argsort(sizes, kind="stable")[(sizes == 0).sum() :], np.log(REGISTERS) + 6
    while len(waiting):
        left = []
        for part in np.split(waiting, np.flatnonzero(np.diff(np.cumsum(sizes[waiting]) // _CHUNK)) + 1):
            owner = np.repeat(np.arange(len(part)), sizes[part])
            minima = _minima(np.concatenate([sets[i] for i in part]), owner, spread / sizes[part])
            full = np.isfinite(minima).all(1)
            levels = np.floor(1 - np.log(minima[full] / _SCALE) / np.log(BASE))
            registers[part[full]] = np.clip(levels, 0, 65535)
            left.append(part[~full])
        waiting, spread = np.concatenate(left), spread * 2
    return registers


def band_size(similarity: float, missed: float = 1e-4) -> int:
    """The most registers a band can have while pairs of this similarity share none with a chance below ``missed``."""
    fits = [r for r in range(1, 33) if (1 - similarity**r) ** (REGISTERS // r) < missed]
    return max(fits, default=1)


def band_keys(registers: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit key for each band of ``rows`` registers; equal registers in the same band give equal keys."""
    bands = REGISTERS // rows
    parts = registers[:, : bands * rows].reshape(len(registers), bands, rows).astype(np.uint64)
    keys = np.broadcast_to(mix(np.arange(1, bands + 1, dtype=np.uint64)), parts.shape[:2])
    for k in range(rows):
        keys = mix(keys ^ parts[:, :, k])
    return keys


def at_least(registers: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the maximum-likelihood estimate of a set's Jaccard similarity with each other set reaches a value.

    The registers that are equal, larger and smaller have a joint likelihood
    given both set sizes. It has one peak, so the estimate reaches
    ``similarity`` where the likelihood still rises there.
    """
    larger, smaller = (registers > others).sum(1), (registers < others).sum(1)
    u = size / (size + sizes)

    def likelihood(j: float) -> np.ndarray:
        p, q = (-np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE) for x in (u - (1 - u) * j, 1 - u - u * j))
        return larger * np.log(p) + smaller * np.log(q) + (REGISTERS - larger - smaller) * np.log(np.clip(1 - p - q, 1e-9, 1))

    return likelihood(similarity + 1e-4) >= likelihood(similarity - 1e-4)
