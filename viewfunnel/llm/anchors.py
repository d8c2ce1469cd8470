"""Short strings of a line, one of which every line near it has too.

All strings of one size are put in an order that is the same for every line.  A
line's anchors are its first strings in that order: as many as it takes until
more of them than the allowed edits lie side by side without overlap.  That many
edits leave one of these whole, so the other line has it; and the line whose
anchors end earlier in the order has no anchor there that the other leaves out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# Longer strings are shared less by chance, but leave less room between them.
LONGEST = 12

# Parts of the order tried in turn as a line's anchors.
PARTS = [0.1 * 1.2**i for i in range(13)]

# A packed anchor: part of the string's hash, the line's tag, length and rank, and
# the place of the string.  Lengths and places stop at the largest number.
ANCHOR = np.dtype([("key", "u4"), ("tag", "u4"), ("length", "u2"), ("place", "u2"), ("rank", "u1")])
MOST = 65535

# An anchor with more others within reach first meets one of them only.
CROWD = 50

# Anchors a task gathers before it sends them on, about 50 MB.
ANCHORS_AT_ONCE = 4_000_000

# Pairs of anchors looked at in one go.
PAIRS_AT_ONCE = 4_000_000

_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype="u4")
_WIDE = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 1 << 15
_LAST = np.uint32(0xFFFFFFFF)


def allowed_edits(lengths: np.ndarray, edits: int, percent: int) -> np.ndarray:
    """How far apart lines may be of which the shorter has this length."""
    return np.maximum(edits, lengths * percent // 100)


def string_sizes(shortest: int, edits: int, percent: int) -> np.ndarray:
    """The size of the strings by line length, never falling; the last value
    holds for all longer lines.

    More strings than allowed edits fit side by side into the line.
    """
    lengths = np.arange(max(4000, 4 * LONGEST * (edits + 1)))
    room = lengths // (allowed_edits(lengths, edits, percent) + 1)
    sizes = np.clip(np.where(room < 3, room, room * 4 // 5), 1, LONGEST)
    sizes[:shortest] = LONGEST
    return np.minimum.accumulate(sizes[::-1])[::-1]


def string_order(codes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the ``size`` characters from each place on, by which strings are
    ordered."""
    found = np.empty(max(0, len(codes) - size + 1), "u4")
    for at in range(0, len(found), _BLOCK):
        h = codes[at : at + _BLOCK + size - 1] * _FACTORS[0]
        width = 1
        while width < size:
            step = min(width, size - width)
            h ^= h >> np.uint32(15)
            h = h[:-step] * _FACTORS[1] + h[step:]
            width += step
        h ^= h >> np.uint32(16)
        h *= _FACTORS[2]
        h ^= h >> np.uint32(15)
        found[at : at + _BLOCK] = h
    return found


def anchor_limits(order: np.ndarray, lengths: np.ndarray, allowed: np.ndarray, size: int) -> np.ndarray:
    """How far in the order each line's anchors go."""
    limits = np.full(len(lengths), _LAST - np.uint32(1), "u4")
    left = np.arange(len(lengths))
    for part in PARTS:
        limit = np.uint32(part * 2**32)
        chosen = order <= limit
        places = np.append(np.flatnonzero(chosen), len(order) + size)
        following = np.full(len(order) + size + 1, len(places) - 1, "i4")
        following[0] = 0
        np.cumsum(chosen, out=following[1 : len(order) + 1])
        ends = np.cumsum(lengths[left])
        at, lines, enough = ends - lengths[left], np.arange(len(left)), np.zeros(len(left), bool)
        needed = allowed[left]
        found = 0
        while len(lines):
            place = places[following[at]]
            inside = place < ends[lines]
            last = needed[lines] == found
            enough[lines[inside & last]] = True
            go = inside & ~last
            lines, at, found = lines[go], place[go] + size, found + 1
        limits[left[enough]] = limit
        order = order[np.repeat(~enough, lengths[left])]
        left = left[~enough]
        if not len(left):
            break
    return limits


def anchors(codes: np.ndarray, lengths: np.ndarray, allowed: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of lines whose characters follow each other in ``codes``: a
    hash of the string, the number of the line and the place in it.
    """
    ends = np.cumsum(lengths)
    order = np.append(string_order(codes, size), np.zeros(size - 1, "u4"))
    np.minimum(order, _LAST - np.uint32(1), out=order)
    for back in range(1, size):
        order[ends - back] = _LAST
    places = np.flatnonzero(order <= np.repeat(anchor_limits(order, lengths, allowed, size), lengths))
    lines = np.searchsorted(ends, places, side="right")
    hashes = np.full(len(places), size, "u8")
    for i in range(size):
        hashes = (hashes + codes[places + i]) * _WIDE
        hashes ^= hashes >> np.uint64(32)
    return hashes, lines, places - (ends - lengths)[lines]


def squeeze(found: np.ndarray) -> bytes:
    """Anchors in order of their keys, compressed byte by byte."""
    found = found[np.argsort(found["key"])]
    found["key"] = np.diff(found["key"], prepend=np.uint32(0))
    return pa.compress(found.view("u1").reshape(len(found), -1).T.tobytes(), codec="zstd", asbytes=True)


def unsqueeze(packed: bytes, count: int) -> np.ndarray:
    """The anchors that ``squeeze`` compressed."""
    columns = np.frombuffer(pa.decompress(packed, count * ANCHOR.itemsize, codec="zstd", asbytes=True), "u1")
    found = columns.reshape(-1, count).T.copy().view(ANCHOR).reshape(count)
    found["key"] = np.cumsum(found["key"], dtype="u4")
    return found


def by_bucket(waiting: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """A row for each bucket: ``bucket, count, anchors``."""
    bucket, found = (np.concatenate(parts) for parts in zip(*waiting, strict=True))
    order = np.argsort(bucket, kind="stable")
    numbers, starts = np.unique(bucket[order], return_index=True)
    parts = np.split(found[order], starts[1:]) if len(numbers) else []
    columns = [pa.array(numbers.astype("i4")), pa.array([len(p) for p in parts], pa.int32()), pa.array([squeeze(p) for p in parts], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "count", "anchors"])


def packed_anchors(buckets: int, shortest: int, edits: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from batches of lines (``a, line, rank``) to their anchors, packed by
    ``bucket``.

    Lines are known by the lower half of ``a``.  Each line has anchors of every
    size that lines as long or shorter near it have.
    """
    sizes = string_sizes(shortest, edits, percent)

    def size_at(lengths: np.ndarray) -> np.ndarray:
        return sizes[np.clip(lengths, shortest, len(sizes) - 1)]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            values, firsts = np.unique(batch.column(0).to_numpy(), return_index=True)
            tags, ranks = (values & 0xFFFFFFFF).astype("u4"), batch.column(2).to_numpy()[firsts]
            lines = batch.column(1).take(pa.array(firsts)).to_pylist()
            lengths = np.fromiter(map(len, lines), "i8", len(lines))
            codes = np.frombuffer("".join(lines).encode("utf-32-le"), "u4")
            allowed = allowed_edits(lengths, edits, percent)
            least, most = size_at(lengths - allowed), size_at(lengths)
            for size in np.unique(sizes[shortest:]).tolist():
                chosen = (least <= size) & (size <= most)
                if not chosen.any():
                    continue
                part = codes if chosen.all() else codes[np.repeat(chosen, lengths)]
                hashes, number, place = anchors(part, lengths[chosen], allowed[chosen], size)
                found = np.empty(len(hashes), ANCHOR)
                found["key"] = hashes & np.uint64(0xFFFFFF)
                found["tag"] = tags[chosen][number]
                found["length"] = np.minimum(lengths[chosen], MOST)[number]
                found["rank"] = ranks[chosen][number]
                found["place"] = np.minimum(place, MOST)
                waiting.append(((hashes >> np.uint64(32)) % np.uint64(buckets), found))
            if sum(len(found) for _, found in waiting) >= ANCHORS_AT_ONCE:
                yield by_bucket(waiting)
                waiting = []
        if waiting:
            yield by_bucket(waiting)

    return pack


def length_steps(shortest: int, edits: int, percent: int) -> np.ndarray:
    """Lengths that part lines so that near ones are in the same or in
    neighbouring parts."""
    steps = [shortest]
    while steps[-1] < MOST:
        steps.append(steps[-1] + max(edits, steps[-1] * percent // 100) + 1)
    return np.array(steps[:-1])


def anchor_pairs(found: np.ndarray, shortest: int, edits: int, percent: int, every: bool = False) -> np.ndarray:
    """The pairs of lines that share an anchor, as far as their lengths and its
    places allow them to be near each other: both tags in one number.

    An anchor in a crowd gives only the pair with the line of the lowest rank
    there, and all lines of the crowd are told by pairs with themselves.  With
    ``every``, all pairs are given in which a line has rank 1.
    """
    steps = length_steps(shortest, edits, percent)
    found = found[np.argsort(found["key"], kind="stable")]
    same = found["key"][1:] == found["key"][:-1]
    found = found[np.append(same, False) | np.append(False, same)]
    if not len(found):
        return np.array([], "i8")
    key = np.cumsum(np.append(0, found["key"][1:] != found["key"][:-1]))
    part = np.searchsorted(steps, found["length"], side="right")
    # Room on either side of each part, so that searches don't reach others.
    width = 4 * (MOST + 1)
    group = key * (len(steps) + 2) + part
    line = group * width + MOST + 1 + found["place"]
    order = np.argsort(line)
    found, line, group = found[order], line[order], group[order]
    tag, length, place = found["tag"].astype("i8"), found["length"].astype("i8"), found["place"].astype("i8")
    reach = np.where(length == MOST, MOST, allowed_edits(length, edits, percent))
    here = np.arange(len(line))
    if every:
        here = here[found["rank"] == 1]
    at, reach = line[here], reach[here]

    def within(shift: int) -> tuple[np.ndarray, np.ndarray]:
        return np.searchsorted(line, at + shift - reach), np.searchsorted(line, at + shift + reach, side="right")

    ranges = [within(0), within(width), within(-width)] if every else [(here + 1, within(0)[1]), within(width)]
    pairs = []
    for start, end in ranges:
        counts = np.maximum(end - start, 0)
        if not every and (counts > CROWD).any():
            crowded = np.flatnonzero(counts > CROWD)
            edge = np.zeros(len(line) + 1, "i8")
            np.add.at(edge, start[crowded], 1)
            np.add.at(edge, end[crowded], -1)
            inside = np.cumsum(edge[:-1]) > 0
            inside[crowded] = True
            marked = np.unique(tag[inside])
            pairs.append(marked << 32 | marked)
            firsts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            lowest = np.lexsort((found["rank"], group))[firsts]
            x, y = tag[crowded], tag[lowest[np.searchsorted(firsts, start[crowded], side="right") - 1]]
            pairs.append(np.unique((np.minimum(x, y) << 32 | np.maximum(x, y))[x != y]))
            counts[crowded] = 0
        total = np.cumsum(counts)
        cuts = [*np.unique(np.searchsorted(total, np.arange(0, total[-1] if len(total) else 0, PAIRS_AT_ONCE))).tolist(), len(here)]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            n = counts[low:high]
            one = np.repeat(here[low:high], n)
            other = np.arange(len(one)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(start[low:high], n)
            moved = np.abs(place[one] - place[other])
            rest = np.abs(length[one] - place[one] - length[other] + place[other])
            shorter = np.minimum(length[one], length[other])
            near = (moved + rest <= allowed_edits(shorter, edits, percent)) | (np.maximum(length[one], length[other]) == MOST)
            x, y = tag[one[near]], tag[other[near]]
            pairs.append(np.unique((np.minimum(x, y) << 32 | np.maximum(x, y))[x != y]))
    return np.unique(np.concatenate(pairs)) if pairs else np.array([], "i8")


def letter_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to lines, the last column, how often each of 32 classes of characters
    occurs.  One edit changes two counts by one at most."""
    for batch in batches:
        lines = batch.column(batch.num_columns - 1).to_pylist()
        codes = np.frombuffer("".join(lines).encode("utf-32-le"), "u4")
        number = np.repeat(np.arange(len(lines)), np.fromiter(map(len, lines), "i8", len(lines)))
        counts = np.bincount(number * 32 + codes % 32, minlength=32 * len(lines)).astype("i4")
        letters = pa.ListArray.from_arrays(pa.array(np.arange(len(lines) + 1, dtype="i4") * 32), pa.array(counts))
        yield pa.RecordBatch.from_arrays([*batch.columns, letters], [*batch.schema.names, "letters"])
