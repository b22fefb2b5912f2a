"""Words of whole texts as 64-bit hashes, computed on UTF-8 bytes with numpy.

A word is a run of bytes other than space and the control characters 9 to 13.
Work goes block by block, so memory stays bounded however long a text is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import zstandard

#: Text is handled in blocks of about this many bytes.
BLOCK_BYTES = 1 << 20
#: Longer words are hashed one by one.
LONG_WORD = 64

_random = np.random.default_rng(20240501)
_BYTE_VALUE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[65:91] = _BYTE_VALUE[97:123]
_PLACE = np.cumprod(np.full(LONG_WORD, 0x9E3779B97F4A7C15, np.uint64))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one map)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _block_hashes(data: np.ndarray, fold_case: bool) -> np.ndarray:
    space = _IS_SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space, [True])).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data)))) if starts[0] == 0 else None
    if place is None:
        data, space = data[starts[0] :], space[starts[0] :]
        ends, starts = ends - starts[0], starts - starts[0]
        place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    values = (_FOLDED_VALUE if fold_case else _BYTE_VALUE)[data] * _PLACE[np.minimum(place, LONG_WORD - 1)]
    values[space] = 0
    hashes = mix(np.add.reduceat(values, starts) + lengths.astype(np.uint64))
    for i in np.flatnonzero(lengths > LONG_WORD):
        word = data[starts[i] : ends[i]].tobytes()
        digest = hashlib.blake2b(word.lower() if fold_case else word, digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes


def word_hashes(texts: list[str | None], fold_case: bool = True) -> Iterator[np.ndarray]:
    """One array of word hashes per text, in text order; ASCII capitals count as small letters if ``fold_case``."""
    pending: list[bytes] = []
    size = 0

    def flush() -> Iterator[np.ndarray]:
        if not pending:
            return
        # a lone marker word between texts tells where each ends
        data = np.frombuffer(b" \x00 ".join(pending) + b" \x00", np.uint8)
        hashes = _block_hashes(data, fold_case)
        marks = np.flatnonzero(hashes == _MARK)
        if len(marks) != len(pending):  # some text holds the marker itself as a word
            for raw in pending:
                yield _block_hashes(np.frombuffer(raw, np.uint8), fold_case)
            return
        start = 0
        for end in marks:
            yield hashes[start:end]
            start = end + 1

    for text in texts:
        raw = (text or "").encode("utf-8", "surrogatepass")
        if len(raw) > BLOCK_BYTES:
            yield from flush()
            pending, size = [], 0
            yield np.concatenate([_block_hashes(np.frombuffer(part, np.uint8), fold_case) for part in _parts(raw)])
            continue
        pending.append(raw)
        size += len(raw)
        if size > BLOCK_BYTES:
            yield from flush()
            pending, size = [], 0
    yield from flush()


def _parts(raw: bytes) -> Iterator[bytes]:
    """A long text in blocks that end at a space (or, within a huge word, where the word ends)."""
    start = 0
    while start < len(raw):
        end = start + BLOCK_BYTES
        while end < len(raw) and not _IS_SPACE[raw[end]]:
            end += 1
        yield raw[start:end]
        start = end


_MARK = _block_hashes(np.frombuffer(b"\x00", np.uint8), True)[0]


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one run; no words, none."""
    if not len(words):
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for i in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : i + count]
    return distinct(mix(total))


def distinct(numbers: np.ndarray) -> np.ndarray:
    """Sorted distinct numbers."""
    numbers = np.sort(numbers)
    return numbers[np.append(True, numbers[1:] != numbers[:-1])[: len(numbers)]]


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in ``known``, which is sorted; quick for few values and many known ones."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes, all first bytes first, so that small ones take little room."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(len(numbers), numbers.dtype.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(packed: bytes, kind: type) -> np.ndarray:
    """What ``pack`` was given, as numbers of the same ``kind``."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()
