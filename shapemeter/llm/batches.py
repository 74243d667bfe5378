"""Arrow batches of texts: slices of bounded size and their words as numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_NOT_LETTERS = re.compile(r"[^\w\n]|[\d_]")
_EDGE = 0x110000  # stands before and after every word; no character has this number
_MIX = np.uint64(0x9E3779B97F4A7C15)


def text_slices(batches, column: str = "text", chars: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``chars`` bytes of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(batch):
            done = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, done + chars, "right")))
            yield batch.slice(start, end - start)
            start = end


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """(code of every word, where each text's words begin and end, the distinct words).

    Words are separated by ASCII white space; null texts have none.
    """
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = split.flatten()
    offsets = split.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    if not real.all():  # leading and trailing blanks give empty words
        offsets = np.concatenate([[0], np.cumsum(real)])[offsets]
        flat = flat.filter(pa.array(real))
    coded = flat.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), offsets, coded.dictionary.to_pylist()


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each text's word values; ``values`` may have several columns."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def letters_of(distinct: list[str]) -> list[str]:
    """The words in lower case without anything but letters."""
    if not distinct:
        return []
    # The pattern leaves signs like the half or a Roman eight, which few words hold.
    left = _NOT_LETTERS.sub("", "\n".join(distinct).lower()).split("\n")
    return [w if w.isalpha() else "".join(filter(str.isalpha, w)) for w in left]


def character_grams(letters: list[str], order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of the n-gram ending at each character for every n, length of the longest n-gram
    inside the word and its edges, number of the word). Words without letters have no characters.
    """
    sizes = np.fromiter(map(len, letters), np.int64, len(letters))
    used = np.flatnonzero(sizes)
    text = np.frombuffer("".join(letters).encode("utf-32-le", "surrogatepass"), "<u4")
    lengths = sizes[used] + 2
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    codes = np.full(len(place), _EDGE, np.uint64)
    codes[(place > 0) & (place < np.repeat(lengths, lengths) - 1)] = text
    grams = np.zeros((order + 1, len(place)), np.uint64)
    for n in range(1, order + 1):
        grams[n, 1:] = grams[n - 1, :-1]
        grams[n] = (grams[n] ^ (codes + np.uint64(n << 32))) * _MIX
        grams[n] ^= grams[n] >> np.uint64(31)
    return grams, np.minimum(place + 1, order), np.repeat(used, lengths)


def word_hashes(distinct: list[str]) -> np.ndarray:
    """64-bit hashes of words, the same in every process."""
    import xxhash

    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in
                        (w.encode("utf-8", "surrogatepass") for w in distinct)), np.uint64, len(distinct))


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of ordered pairs of hashes."""
    x = (left * _MIX) ^ (right + (left >> np.uint64(29)))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))
