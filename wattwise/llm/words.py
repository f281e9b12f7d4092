"""Hashes of words and word shingles for whole Arrow columns at once.

A word is a run of letters and digits, compared in lower case; every byte of a
non-ASCII character counts as a letter.  A text's shingles are its runs of
five words; a text of one to four words has one shingle of all its words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
BLOCK = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)

IS_WORD = np.zeros(256, dtype=bool)
IS_WORD[ord("0") : ord("9") + 1] = True
IS_WORD[ord("a") : ord("z") + 1] = True
IS_WORD[128:] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (multiply and fold, twice)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))


class Powers:
    """Powers of the multiplier and of its inverse modulo 2^64, grown on demand."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < size:
            size = max(size, 2 * BLOCK)
            for name, factor in (("up", MULTIPLIER), ("down", INVERSE)):
                steps = np.full(size, factor, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps))
        return cls.up, cls.down


def span_hashes(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Order-sensitive hash of values[begin:end] for each span, in one pass."""
    up, down = Powers.upto(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return (total[end] - total[begin]) * down[begin]


class Words(NamedTuple):
    hashes: np.ndarray  # one per word, all texts in a row
    first: np.ndarray  # index of each text's first word, and the total count
    stems: np.ndarray  # hashes of the words' beginnings, one column per length


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case bytes of all texts, each followed by a line feed, and their offsets."""
    wide = pc.fill_null(texts.cast(pa.large_string()), "")
    end, none = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())
    joined = pc.binary_join_element_wise(pc.utf8_lower(wide), end, none)
    if not len(joined):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = joined.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[joined.offset :][: len(joined) + 1]
    return np.frombuffer(data, dtype=np.uint8)[: offsets[-1]], offsets


def word_hashes(texts: pa.Array, stem_lengths: tuple[int, ...] = ()) -> Words:
    """Hash every word; stems shorter than asked for hash to 0."""
    data, offsets = text_bytes(texts)
    found, places, stems = [], [], []
    low = 0
    while low < len(data):
        high = min(low + BLOCK, len(data))
        while IS_WORD[data[high - 1]]:  # a block ends after a separator
            rest = IS_WORD[data[high : high + BLOCK]]
            high += int(np.argmin(rest)) + 1 if not rest.all() else len(rest)
        part = data[low:high]
        inside = np.concatenate(([False], IS_WORD[part]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        begin, end = edges[::2], edges[1::2]
        values = BYTE_VALUES[part]
        found.append(mixed(span_hashes(values, begin, end)))
        places.append(begin + low)
        if stem_lengths:
            stems.append(
                np.stack(
                    [
                        np.where(
                            end - begin >= n,
                            mixed(span_hashes(values, begin, np.minimum(begin + n, len(part))) + np.uint64(n)),
                            np.uint64(0),
                        )
                        for n in stem_lengths
                    ],
                    axis=1,
                )
            )
        low = high
    hashes = np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)
    place = np.concatenate(places) if places else np.zeros(0, dtype=np.int64)
    return Words(
        hashes,
        np.searchsorted(place, offsets),
        np.concatenate(stems) if stems else np.zeros((len(hashes), len(stem_lengths)), np.uint64),
    )


class Shingles(NamedTuple):
    hashes: np.ndarray
    owner: np.ndarray  # index of the text each shingle belongs to
    first: np.ndarray  # index of each text's first shingle, and the total count


def shingle_hashes(words: Words, size: int = SHINGLE_WORDS) -> Shingles:
    count = np.diff(words.first)
    owner = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(owner)) - words.first[:-1][owner]
    left = count[owner] - place
    padded = np.concatenate((words.hashes, np.zeros(size, dtype=np.uint64)))
    total = np.zeros(len(owner), dtype=np.uint64)
    for step in range(size):
        factor = np.uint64(pow(MULTIPLIER, step + 1, 1 << 64))
        total += np.where(left > step, padded[step : step + len(owner)], np.uint64(0)) * factor
    kept = (left >= size) | (place == 0)
    return Shingles(
        mixed(total[kept]),
        owner[kept],
        np.concatenate(([0], np.cumsum(np.where(count > 0, np.maximum(count - size + 1, 1), 0)))),
    )


def counted(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tell repeats within a text apart: (owner, element), sorted by owner.

    The second copy of a shingle in one text is another element than the
    first, so set operations on elements weigh shingles by their count.
    Owners must be below 65,536.
    """
    keys = (owner.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16))
    keys.sort()
    index = np.arange(len(keys))
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    copy = index - np.maximum.accumulate(np.where(new, index, 0))
    element = (keys & np.uint64((1 << 48) - 1)) + (copy.astype(np.uint64) * np.uint64(MULTIPLIER))
    return (keys >> np.uint64(48)).astype(np.int64), mixed(element)
