"""Numbers for the words of a text, computed on its bytes as arrays rather than word by word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SLICE_BYTES = 1 << 20
GROUP_BYTES = 1 << 16
BASE = 0x9E3779B97F4A7C15


def _powers(factor: int) -> np.ndarray:
    factors = np.full(SLICE_BYTES, factor, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


POWERS, INVERSES = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))
WHITE_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def mix(ids: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that all their bits look random."""
    ids = (ids ^ (ids >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    ids = (ids ^ (ids >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ids ^ (ids >> np.uint64(31))


def _numbered(text: bytes, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word of ``text``, as ``word_ids`` gives it, and where the word starts."""
    text, found, places, at = text.translate(table), [np.array([], np.uint64)], [np.array([], np.int64)], 0
    while at < len(text):
        end = at + SLICE_BYTES if len(text) > at + SLICE_BYTES else len(text)
        end = end if end == len(text) else text.rfind(b" ", at, end) + 1 or end
        codes = np.frombuffer(text, np.uint8, end - at, at)
        edges = np.flatnonzero(np.diff(codes != 32, prepend=False, append=False))
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * POWERS[: len(codes)], out=sums[1:])
        starts, ends = edges[::2], edges[1::2]
        found.append(mix((sums[ends] - sums[starts]) * INVERSES[starts]))
        places.append(starts + at)
        at = end
    return np.concatenate(found), np.concatenate(places)


def word_ids(text: bytes, table: bytes = WHITE_SPACE) -> np.ndarray:
    """A 64-bit number for each word of ``text``, equal words having equal numbers.

    ``table`` translates bytes first; words are then what spaces part. Each is a
    polynomial over its bytes, taken from running sums over the whole text. A
    word longer than ``SLICE_BYTES`` gets several numbers.
    """
    return _numbered(text, table)[0]


def groups_of_word_ids(texts: Iterable[bytes], table: bytes = WHITE_SPACE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ``word_ids`` of many texts one after another, and how many each text has, for ``GROUP_BYTES`` of texts at a time.

    Short texts are worked on together, as each would take longer to begin than to do.
    """
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > GROUP_BYTES:
            yield _group(group, table)
            group, size = [], 0
        group.append(text)
        size += len(text) + 1
    if group:
        yield _group(group, table)


def _group(texts: list[bytes], table: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids, starts = _numbered(b" ".join(texts), table)
    ends = np.cumsum([len(text) + 1 for text in texts])
    return ids, np.diff(np.searchsorted(starts, ends), prepend=0)
