"""Sorting the suffixes of a text in two stages."""

from __future__ import annotations

import numpy as np
import xxhash

# Bytes that a group of equal suffixes can skip at once, a power of two.
BLOCK = 64

# A random number for each byte value, and an odd factor, for rolling hashes.
BYTE_HASHES = np.frombuffer(b"".join(xxhash.xxh3_64_digest(bytes([b])) for b in range(256)), ">u8").astype("u8")
FACTOR = 0x9E3779B97F4A7C15


def string_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes, a power of two, from each place on."""
    hashes, factor, reach = BYTE_HASHES[text], FACTOR, 1
    while reach < length:
        hashes = hashes[:-reach] * np.uint64(factor) + hashes[reach:]
        factor, reach = factor * factor % 2**64, 2 * reach
    return hashes


def packed(text: np.ndarray) -> np.ndarray:
    """Eight bytes from each place on as one number that sorts like them."""
    padded = np.concatenate([text, np.zeros(8, "u1")])
    return np.ndarray(len(text), ">u8", padded, strides=(1,))


def directly_sorted(text: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """``places`` in the order of at least the first ``depth`` bytes from there on.

    Suffixes are compared eight bytes at a time, and only those equal to another
    go on.  Where a whole group of them agrees for ``BLOCK`` bytes, told by a hash,
    it skips these at once.
    """
    words, blocks = packed(text), string_hashes(text, BLOCK)
    first = words[places].astype("u8")
    order = np.argsort(first, kind="stable")
    places, first = places[order], first[order]
    new = np.concatenate([[True], first[1:] != first[:-1]])
    where = np.flatnonzero(~new | ~np.append(new[1:], True))
    # The suffixes still tied: their slots among all, groups and known bytes.
    group, known = np.cumsum(new)[where], np.full(len(where), 8)
    while len(where):
        held = places[where]
        starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        sizes = np.diff(np.append(starts, len(group)))
        ahead = blocks[held + known]
        agreed = np.repeat(np.logical_and.reduceat(ahead == np.repeat(ahead[starts], sizes), starts), sizes)
        following = np.where(agreed, 0, words[held + known])
        order = np.lexsort((following, group))
        places[where] = held[order]
        following = following[order]
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (following[1:] != following[:-1])])
        known += np.where(agreed, BLOCK, 8)
        left = (~new | ~np.append(new[1:], True)) & (known < depth)
        where, group, known = where[left], np.cumsum(new)[left], known[left]
    return places


def sorted_suffixes(text: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The places marked in ``wanted``, and some others, sorted by the ``depth``
    bytes from there on.

    ``text`` must end in ``depth + 2 * BLOCK`` zero bytes, with no wanted place
    among them.  Suffixes smaller than their successors are sorted directly.
    Each of the others begins with a greater byte than a suffix already in
    place, or repeats its own first byte: going through the buckets of first
    bytes in order puts it behind those that are smaller.
    """
    if not wanted.any():
        return np.zeros(0, "i8")
    start = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
    values = text[start].astype("i2")
    smaller = np.repeat(np.append(values[1:] > values[:-1], True), np.diff(np.append(start, len(text))))
    # A suffix that is not sorted directly needs its successor, and so on.
    direct = np.flatnonzero(smaller)
    places = np.flatnonzero(wanted)
    begun = np.cumsum(wanted)
    ended = np.cumsum(np.bincount(direct[np.searchsorted(direct, places)] + 1, minlength=len(text)))
    needed = begun > ended

    order = directly_sorted(text, np.flatnonzero(smaller & needed), depth)
    bounds = np.searchsorted(text[order], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    found = []
    for byte in range(256):
        bucket = waiting[byte]
        wave = np.concatenate(bucket) if bucket else np.zeros(0, "i8")
        bucket = [wave]
        while len(wave := wave[wave > 0]):
            wave = wave[needed[wave - 1] & (text[wave - 1] == byte)] - 1
            bucket.append(wave)
        block = np.concatenate([*bucket, order[bounds[byte] : bounds[byte + 1]]])
        found.append(block)
        before = block[block > 0] - 1
        before = before[needed[before] & (text[before] > byte)]
        before = before[np.argsort(text[before], kind="stable")]
        edges = np.flatnonzero(np.diff(text[before])) + 1
        for part in np.split(before, edges) if len(before) else []:
            waiting[text[part[0]]].append(part)
    return np.concatenate(found)


def common_starts(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix in ``order`` has a common prefix of at least ``length``
    bytes with the next."""
    rows = np.ndarray((len(text) - length + 1, length), "u1", text, strides=(1, 1))
    same = np.zeros(max(len(order) - 1, 0), bool)
    words = packed(text)
    likely = np.flatnonzero((words[order[:-1]] == words[order[1:]]) & (words[order[:-1] + length - 8] == words[order[1:] + length - 8]))
    for part in np.array_split(likely, len(likely) // 4096 + 1):
        same[part] = (rows[order[part]] == rows[order[part + 1]]).all(1)
    return same
