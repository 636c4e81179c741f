"""Vectorised splitting and hashing of words over whole Arrow text columns.

Texts stay UTF-8 bytes: numpy finds the words of thousands of documents at once and
gives each a 64-bit hash, so that no Python object is made per word. Upper-case A-Z
counts as lower case; words are separated by ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WINDOW_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return data + ((data - np.uint8(65)) < 26).view(np.uint8) * np.uint8(32)


def space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return (data == 32) | ((data - np.uint8(9)) < 5)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over all output bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    """base ** (0 .. n - 1) modulo 2 ** 64."""
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    with np.errstate(over="ignore"):
        return np.cumprod(out, dtype=np.uint64)


_POWERS = {"up": _powers(_MULTIPLIER, 2 * WINDOW_BYTES),
           "down": _powers(_INVERSE, 2 * WINDOW_BYTES)}


def _power(which: str, n: int) -> np.ndarray:
    if len(_POWERS[which]) >= n:
        return _POWERS[which]
    return _powers(_MULTIPLIER if which == "up" else _INVERSE, n)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and where each text starts (and the last ends).

    Null texts count as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, most: int = 4 * WINDOW_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts take about ``most`` bytes together; a longer text stands alone."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(sizes):
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + most, side="right")))
        yield at, end
        at = end


def words(data: np.ndarray, offsets: np.ndarray, cuts=None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word of the texts, in order.

    A word also ends where its text ends. ``cuts(window)`` may name further positions at
    which words are cut: a mask over the window's bytes, true where a new piece starts.
    Works through windows that end between words, so memory doesn't follow the texts' length.
    """
    parts, at = [], 0
    firsts = offsets[:-1]
    while at < len(data):
        end = min(len(data), at + WINDOW_BYTES)
        while end < len(data) and not space(data[end:end + 1])[0]:
            step = space(data[end:end + 65536])
            end = end + int(np.argmax(step)) if step.any() else min(len(data), end + len(step))
        window = lower(data[at:end])
        solid = ~space(window)
        fresh = np.zeros(len(window) + 1, dtype=bool)
        fresh[firsts[np.searchsorted(firsts, at):np.searchsorted(firsts, end)] - at] = True
        if cuts is not None:
            fresh[:-1] |= cuts(window)
        before = np.concatenate(([False], solid[:-1]))
        starts = np.flatnonzero(solid & (~before | fresh[:-1]))
        after = np.concatenate((solid[1:], [False]))
        ends = np.flatnonzero(solid & (~after | fresh[1:])) + 1
        total = np.zeros(len(window) + 1, np.uint64)
        np.cumsum((window.astype(np.uint64) + np.uint64(1)) * _power("up", len(window))[:len(window)], out=total[1:])
        hashes = (total[ends] - total[starts]) * _power("down", len(window))[starts]
        parts.append((starts + at, ends + at, mix(hashes)))
        at = end
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*parts))


def per_text(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each text's words begin in the list of all words (and where the last ends)."""
    return np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``size`` consecutive words, sorted within each text, and each set's bounds.

    A text with fewer words has its whole sequence as its only shingle; one without words has none.
    """
    starts, _, hashes = words(data, offsets)
    bounds = per_text(starts, offsets)
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    value = np.zeros(len(hashes), np.uint64)
    left = bounds[1:][owner] - np.arange(len(hashes))
    for k in range(size):
        moved = np.concatenate((hashes[k:], np.zeros(min(k, len(hashes)), np.uint64)))
        value = mix(value + np.uint64(k + 1)) + np.where(left > k, moved, np.uint64(0))
    value = mix(value)
    keep = (left >= size) | ((counts[owner] < size) & (left == counts[owner]))
    owner, value = owner[keep], value[keep]
    # One sort by text and leading hash bits; whole hashes are compared after it.
    room = np.uint64(max(1, int(len(counts)).bit_length()))
    order = np.argsort((owner.astype(np.uint64) << (np.uint64(64) - room)) | (value >> room))
    owner, value = owner[order], value[order]
    if len(value):
        new = np.concatenate(([True], (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])))
        owner, value = owner[new], value[new]
    return value, np.searchsorted(owner, np.arange(len(counts) + 1))
