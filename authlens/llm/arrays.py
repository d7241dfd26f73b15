"""Texts as numpy arrays of code points, so that tasks can hash words and character n-grams of a
whole batch at once."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

# Ship this module's functions to Python workers by value, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BASIC = 1 << 16  # code points of the basic plane, for which tables are kept
TABLES: dict[str, np.ndarray] = {}


def letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each code point of the basic plane: its lower case where that is one character, and
    whether it is a letter. Built once per worker."""
    if not TABLES:
        signs = [chr(i) for i in range(BASIC)]
        lower = [x.lower() for x in signs]
        TABLES["lower"] = np.array([ord(x) if len(x) == 1 else i for i, x in enumerate(lower)], dtype=np.uint32)
        TABLES["letter"] = np.array([x.isalpha() for x in signs])
    return TABLES["lower"], TABLES["letter"]


@dataclass
class Texts:
    """Joined texts with a zero after each. ``codes`` are lower-cased code points, ``letter``
    marks letters and ``capital`` those that were upper case. Text ``i`` begins at ``starts[i]``;
    ``starts`` has one entry more."""

    codes: np.ndarray
    letter: np.ndarray
    capital: np.ndarray
    starts: np.ndarray

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each run of letters begins and ends, and the first word of each text (one entry
        more than texts)."""
        edges = np.flatnonzero(np.diff(np.concatenate([[False], self.letter, [False]]).astype(np.int8)))
        begins, ends = edges[::2], edges[1::2]
        return begins, ends, np.searchsorted(begins, self.starts)


def as_arrays(texts: Sequence[str | None]) -> Texts:
    """Null texts count as empty."""
    lower, is_letter = letter_tables()
    texts = [text or "" for text in texts]
    joined = "\0".join([*texts, ""])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    basic = np.minimum(codes, BASIC - 1)
    beyond = np.flatnonzero(codes >= BASIC)
    letter = is_letter[basic]
    if len(beyond):
        signs, at = np.unique(codes[beyond], return_inverse=True)
        letter[beyond] = np.array([chr(x).isalpha() for x in signs])[at]
    small = np.where(codes < BASIC, lower[basic], codes)
    return Texts(small, letter, codes != small, np.cumsum([0, *(len(text) + 1 for text in texts)]))


def mixed(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The given number of well-mixed bits of each unsigned 64-bit hash."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def ngrams(codes: np.ndarray, n: int, bits: int) -> np.ndarray:
    """Hash the ``n`` code points that begin at each position but the last ``n - 1``."""
    total = np.full(max(0, len(codes) - n + 1), n, dtype=np.uint64)
    for i in range(n):
        total = total * np.uint64(0x100000001B3) + codes[i : i + len(total)].astype(np.uint64)
    return mixed(total, bits)


def word_hashes(texts: Texts, begins: np.ndarray, ends: np.ndarray, bits: int) -> np.ndarray:
    """Hash the code points of each word, whatever its length."""
    if not len(begins):
        return np.zeros(0, dtype=np.int64)
    # Sums over a word of code x base^place, with the place counted from the word's end.
    place = np.repeat(ends, ends - begins) - np.flatnonzero(texts.letter) - 1
    base = np.full(int(place.max()) + 1, 0x100000001B3, dtype=np.uint64)
    base[0] = 1
    terms = (texts.codes[texts.letter].astype(np.uint64) + np.uint64(1)) * np.multiply.accumulate(base)[place]
    return mixed(np.add.reduceat(terms, np.cumsum([0, *(ends - begins)[:-1]])), bits)


def pieces(texts: Sequence[str | None], characters: int = 1_000_000) -> Iterator[slice]:
    """Cut a batch so that each piece holds about so many characters, or one longer text."""
    first = total = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if total and total + n > characters:
            yield slice(first, i)
            first, total = i, 0
        total += n
    if first < len(texts):
        yield slice(first, len(texts))
