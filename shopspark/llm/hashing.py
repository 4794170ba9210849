"""Vectorized 64-bit hashes of words, shingles and byte windows, for use inside tasks.

All functions work on whole batches of texts at once and give the same values
in every process, so hashes made by different executors can be joined.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
CHUNK = 1 << 20  # bytes hashed at once; bounds the memory of one step


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values: near inputs get unrelated outputs."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def powers(base: int, count: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64."""
    out = np.full(count, base % 2**64, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class PowerTable:
    """Powers of an odd base and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.empty(0, np.uint64)

    def get(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < count:
            self.up, self.down = powers(self.base, count), powers(self.inverse, count)
        return self.up[:count], self.down[:count]


POWERS = PowerTable(0x5851F42D4C957F2D)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums of bytes; differences of two give the hash of the text between."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * POWERS.get(len(data))[0], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of data[start:end]; equal bytes give equal hashes wherever they stand."""
    out = sums[ends] - sums[starts]
    out *= POWERS.get(len(sums))[1][starts]
    return mix(out)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each of the given runs, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def chunks(texts: Sequence[bytes]) -> Iterator[tuple[int, bytes]]:
    """(index of the text, piece): texts over CHUNK are cut at white space where they have any."""
    for number, text in enumerate(texts):
        at = 0
        while len(text) - at > CHUNK:
            cut = max(text.rfind(b" ", at, at + CHUNK), text.rfind(b"\n", at, at + CHUNK))
            if cut <= at:  # a word longer than a chunk stays whole
                found = [x for x in (text.find(b" ", at + CHUNK), text.find(b"\n", at + CHUNK)) if x >= 0]
                cut = min(found, default=len(text))
            yield number, text[at:cut]
            at = cut
        yield number, text[at:]


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs without ASCII white space), and the number of words of each text."""
    counts, hashes, held, size = np.zeros(len(texts), np.int64), [], [], 0

    def flush() -> None:
        data = np.frombuffer(b"\n".join([piece for _, piece in held]) + b"\n", np.uint8)
        blank = IS_SPACE[data]
        edges = np.flatnonzero(np.diff(blank, prepend=True))
        starts, ends = edges[0::2], edges[1::2]
        hashes.append(range_hashes(prefix_sums(data), starts, ends))
        lengths = np.fromiter((len(piece) + 1 for _, piece in held), np.int64, len(held))
        owner = np.fromiter((number for number, _ in held), np.int64, len(held))
        where = np.searchsorted(np.cumsum(lengths), starts, side="right")
        np.add.at(counts, owner, np.bincount(where, minlength=len(held))[:len(held)])
        held.clear()

    for number, piece in chunks(texts):
        held.append((number, piece))
        size += len(piece) + 1
        if size >= CHUNK:
            flush()
            size = 0
    if held:
        flush()
    return (np.concatenate(hashes) if hashes else np.empty(0, np.uint64)), counts


def shingle_sets(texts: Sequence[bytes], size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of runs of ``size`` words, sorted within each text, and their number per text.

    Texts are lower-cased (A-Z). A text with fewer words has its whole word
    sequence as one shingle; a text without words has none.
    """
    words, counts = word_hashes([text.lower() for text in texts])
    ends = np.cumsum(counts)
    left = np.repeat(ends, counts) - np.arange(len(words))  # words from here to the end of the text
    whole = np.repeat(counts, counts)
    total = np.repeat(np.minimum(counts, size).astype(np.uint64) * BASE, counts)
    for step in range(size):
        term = np.zeros(len(words), np.uint64)
        term[:len(words) - step] = words[step:] * np.uint64((int(BASE) * (2 * step + 3)) % 2**64 | 1)
        term[left <= step] = 0
        total += term
        total = total * np.uint64(0xD6E8FEB86659FD93)
    starts = (left >= size) | ((whole < size) & (left == whole))
    hashes = mix(total)
    out, sizes = [], np.zeros(len(texts), np.int64)
    for number, (begin, end) in enumerate(zip(ends - counts, ends, strict=True)):
        if end > begin:
            found = np.unique(hashes[begin:end][starts[begin:end]])
            out.append(found)
            sizes[number] = len(found)
    return (np.concatenate(out) if out else np.empty(0, np.uint64)), sizes
