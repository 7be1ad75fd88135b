"""Suffix array of a byte string by two-stage sorting.

A suffix is either smaller or larger than the one that starts a byte later. Only the smaller kind is
sorted directly. The larger kind follows: in a scan of the array from the left, the suffix before each
entry takes the next free place of its first byte's bucket. The scan runs bucket by bucket on whole arrays.
"""

from __future__ import annotations

import numpy as np


def byte_words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on as one number that sorts like them; zeros follow the end."""
    words = text.astype(np.uint64)
    for width in (1, 2, 4):
        words = (words << np.uint64(8 * width)) | np.concatenate((words[width:], np.zeros(min(width, len(words)), np.uint64)))
    return np.concatenate((words, np.zeros(256, np.uint64)))


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix sorts before the one a byte later; the last does not, as the empty one is least."""
    if not len(text):
        return np.zeros(0, bool)
    step = np.sign(np.concatenate((text[1:], [0])).astype(np.int16) - text)
    step[-1] = -1
    # Within a run of equal bytes, the step after the run decides.
    places = np.where(step != 0, np.arange(len(text)), len(text))
    return step[np.minimum.accumulate(places[::-1])[::-1]] > 0


def sort_directly(places: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """``places`` in order of the first ``depth`` bytes from each, eight at a time, ties only."""
    places = places[np.argsort(words[places], kind="stable")]
    value = words[places]
    group = np.cumsum(np.concatenate(([0], value[1:] != value[:-1]))) if len(places) else places
    for at in range(8, depth, 8):
        same = group[1:] == group[:-1]
        tied = np.flatnonzero(np.concatenate((same, [False])) | np.concatenate(([False], same))) if len(places) else places
        if not len(tied):
            break
        ahead = words[np.minimum(places[tied] + at, len(words) - 1)]
        order = np.lexsort((ahead, group[tied]))
        places[tied], ahead, owner = places[tied][order], ahead[order], group[tied]
        # A tie that breaks becomes groups of its own; numbers only need to differ from the neighbours'.
        fresh = np.concatenate(([True], (ahead[1:] != ahead[:-1]) | (owner[1:] != owner[:-1])))
        group = group.copy()
        group[tied] = tied[np.maximum.accumulate(np.where(fresh, np.arange(len(tied)), 0))] + len(words) * (at // 8)
    return places


def suffix_array(text: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``text`` in order of their suffixes; those that agree for ``depth`` bytes stand in any order."""
    smaller = smaller_than_next(text)
    sizes = np.bincount(text, minlength=256)
    ends = np.cumsum(sizes)
    heads = ends - sizes
    result = np.empty(len(text), np.int64)
    direct = sort_directly(np.flatnonzero(smaller), words, depth)
    direct_sizes = np.bincount(text[direct], minlength=256)
    middles = ends - direct_sizes  # in each bucket, the larger kind stands before the smaller
    first = np.cumsum(direct_sizes) - direct_sizes
    for byte in np.flatnonzero(direct_sizes):
        result[middles[byte]:ends[byte]] = direct[first[byte]:first[byte] + direct_sizes[byte]]

    free = heads.copy()

    def place(entries: np.ndarray) -> None:
        before = entries[entries > 0] - 1
        before = before[~smaller[before]]
        if len(before):
            before = before[np.argsort(text[before], kind="stable")]
            counts = np.bincount(text[before], minlength=256)
            offsets = np.cumsum(counts) - counts
            found = text[before]
            result[free[found] + np.arange(len(before)) - offsets[found]] = before
            free[:] += counts

    if len(text):
        result[free[text[-1]]] = len(text) - 1
        free[text[-1]] += 1
    for byte in np.flatnonzero(sizes):
        done = heads[byte]
        while done < free[byte]:  # suffixes placed here may lead to more in the same bucket
            done, entries = free[byte], result[done:free[byte]]
            place(entries)
        place(result[middles[byte]:ends[byte]])
    return result


def common_prefixes(left: np.ndarray, right: np.ndarray, words: np.ndarray, most: int) -> np.ndarray:
    """Bytes, in steps of eight up to ``most``, that the suffixes at two lists of places have in common."""
    length, going = np.zeros(len(left), np.int64), np.arange(len(left))
    for at in range(0, most, 8):
        going = going[words[np.minimum(left[going] + at, len(words) - 1)] == words[np.minimum(right[going] + at, len(words) - 1)]]
        if not len(going):
            break
        length[going] += 8
    return length
