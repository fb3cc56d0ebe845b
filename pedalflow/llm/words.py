"""Words of a batch of texts as NumPy arrays of 64-bit hashes.

The texts stay in Arrow's UTF-8 buffer; words are found and hashed for many
texts at once, in slices of bounded size, so one very long text needs no more
memory per byte than many short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
PIECE_BYTES = 1 << 20

#: Bytes that separate words made of ``[^\x20\x09-\x0D]+``.
WHITE_SPACE = bytes([*range(0x09, 0x0E), 0x20])

_BASE = 0x9E3779B97F4A7C15
_tables: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that every bit depends on all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def letter_values(separators: bytes, lower_case: bool = True) -> np.ndarray:
    """A random 64-bit value for each byte; 0 marks separators.

    With ``lower_case`` A-Z count as a-z.
    """
    values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    values[list(separators)] = 0
    if lower_case:
        values[0x41:0x5B] = values[0x61:0x7B]
    return values


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    if len(_tables.get("powers", ())) < n:
        size = max(n, SLICE_BYTES)
        for name, base in (("powers", _BASE), ("inverses", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _tables[name] = np.cumprod(table, dtype=np.uint64)
    return _tables["powers"], _tables["inverses"]


@dataclass
class Words:
    """All words in text order; text ``i`` has the words ``first[i]:first[i + 1]``.

    ``starts`` and ``ends`` are byte positions in the texts' shared buffer,
    where text ``i`` takes ``offsets[i]:offsets[i + 1]`` of ``raw``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    raw: np.ndarray
    offsets: np.ndarray

    def texts(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets of each; a null text is empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset : binary.offset + len(binary) + 1]
    data = binary.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


def hash_words(texts: pa.Array, values: np.ndarray) -> Words:
    """Find and hash the words of every text, by a table of ``letter_values``."""
    raw, offsets = raw_bytes(texts)
    at, end = int(offsets[0]), int(offsets[-1])
    hashes, starts, ends = [], [], []
    while at < end:
        stop = _cut(raw, values, offsets, at, end)
        letters = values[raw[at:stop]]
        inside = np.zeros(len(letters) + 2, bool)
        inside[1:-1] = letters != 0
        begins, ceases = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        edges = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, stop)] - at
        begins[edges], ceases[edges] = inside[edges + 1], inside[edges]
        first, last = np.flatnonzero(begins), np.flatnonzero(ceases)
        powers, inverses = _powers(len(letters))
        letters *= powers[: len(letters)]
        sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(letters, out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * inverses[first] + (last - first).astype(np.uint64)))
        starts.append(first + at)
        ends.append(last + at)
        at = stop
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    found = join(starts, np.int64)
    return Words(join(hashes, np.uint64), found, join(ends, np.int64), np.searchsorted(found, offsets), raw, offsets)


def _cut(raw: np.ndarray, values: np.ndarray, offsets: np.ndarray, at: int, end: int) -> int:
    """End of the slice that starts at ``at``: never inside a word."""
    stop = min(at + SLICE_BYTES, end)
    while stop < end:
        gaps = np.flatnonzero(values[raw[max(at, stop - 4096) : stop]] == 0)
        if len(gaps):
            return max(at, stop - 4096) + int(gaps[-1]) + 1
        edge = int(offsets[np.searchsorted(offsets, stop, "right") - 1])
        if edge > at:
            return edge
        stop = min(stop + SLICE_BYTES, end)
    return end


def pieces(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows, into parts whose texts take about a MB together.

    One text longer than that makes a part of its own.
    """
    texts = batch.column(column)
    _, offsets = raw_bytes(texts)
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PIECE_BYTES, "right")) - 1)
        yield batch.slice(at, stop - at)
        at = stop


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of runs of ``size`` words of each text, with their offsets.

    A text of fewer words, but not none, has its whole sequence as one shingle.
    Text ``i`` has ``shingles[first[i]:first[i + 1]]``, in ascending order.
    """
    h, first = words.hashes, words.first
    counts = np.diff(first)
    total = len(h)
    runs = np.zeros(total, np.uint64)
    for k in range(size):
        part = np.zeros(total, np.uint64)
        part[: max(total - k, 0)] = h[k:]
        runs = mix(runs * np.uint64(_BASE) + part)
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        runs[first[i]] = mix(np.concatenate([h[first[i] : first[i + 1]], counts[i : i + 1].astype(np.uint64)]) * _powers(size)[0][: counts[i] + 1]).sum()
    held = np.where(counts < size, np.minimum(counts, 1), counts - size + 1)
    new = np.zeros(total, bool)
    for start, stop in zip(first[:-1], first[:-1] + held, strict=True):
        own = runs[start:stop]
        own.sort()
        new[start + 1 : stop] = own[1:] != own[:-1]
    new[first[:-1][held > 0]] = True
    return runs[new], np.concatenate([[0], np.cumsum(new)])[first]
