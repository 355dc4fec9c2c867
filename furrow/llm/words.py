"""Words and word shingles of a batch of texts as numpy arrays, for operators that run in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array

BATCH_DOCS = 500
SHINGLE = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """``codes[starts[i]:starts[i + 1]]`` are the words of text ``i``, as places in ``vocabulary``."""

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array


def slices(batches: Iterator[pa.RecordBatch], rows: int = BATCH_DOCS) -> Iterator[pa.RecordBatch]:
    """Smaller batches, so that memory follows a few hundred texts and not thousands."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def split_words(texts: pa.Array, fold_case: bool = True) -> Words:
    """Lower-case A-Z, unless told not to, and split at blanks, tabs and line breaks; a null text has no words."""
    filled = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(filled) if fold_case else filled)
    starts = lists.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    flat = lists.flatten().dictionary_encode()
    codes = flat.indices.to_numpy(zero_copy_only=False)
    blank = pc.index(flat.dictionary, pa.scalar("", flat.dictionary.type)).as_py()
    if blank >= 0:  # texts that begin or end with a gap
        real = codes != blank
        starts = np.concatenate(([0], np.cumsum(real)))[starts]
        codes = codes[real]
    return Words(codes, starts, flat.dictionary)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A stable 64-bit hash for each word in order."""
    if not len(words.codes):
        return np.zeros(0, np.uint64)
    return hash_array(words.vocabulary.to_numpy(zero_copy_only=False).astype(object), categorize=False)[words.codes]


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words.

    A shorter text is one shingle as a whole; a text without words has none.
    """
    words = split_words(texts)
    hashes = word_hashes(words)
    runs = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for k in range(size):
        runs = runs * _STEP + hashes[k : k + len(runs)]
    runs = _mixed(runs)
    for start, end in zip(words.starts[:-1], words.starts[1:], strict=True):
        if end - start >= size:
            yield np.unique(runs[start : end - size + 1])
        elif end > start:
            whole = np.array([end - start], np.uint64)
            for place in range(start, end):
                whole = whole * _STEP + hashes[place : place + 1]
            yield _mixed(whole)
        else:
            yield np.zeros(0, np.uint64)
