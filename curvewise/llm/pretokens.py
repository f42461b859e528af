"""Encoding whole columns of text with a byte-level BPE vocabulary.

A corpus repeats its words, so the work is done once per distinct word: numpy
finds the word boundaries of a whole batch, each distinct word is encoded
once and remembered, and every text's ids are gathered from the remembered
ones.  How words become ids is left to the caller.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence

import numpy as np
import regex

# Characters handled at once (a longer text is handled alone), and the ids
# kept from earlier words before the store starts afresh.
CHUNK_CHARS = 1 << 20
REMEMBERED_IDS = 1 << 22

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 4
BLANK, APOSTROPHE = 32, 39


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in a vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Powers:
    """Powers of an odd number and of its inverse modulo 2**64, grown on demand."""

    BASE = 0x9E3779B97F4A7C15
    # They grow by so many, not anew for each slightly longer text.
    STEP = 1 << 16

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            def powers(base: int) -> np.ndarray:
                out = np.full(-(-n // self.STEP) * self.STEP, base, np.uint64)
                out[0] = 1
                return np.multiply.accumulate(out)
            self.up, self.down = powers(self.BASE), powers(pow(self.BASE, -1, 1 << 64))
        return self.up[:n], self.down[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start+1, ... of each (start, length), one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


class Vocabulary:
    """What a byte-level BPE file holds: byte ids, merges, token bytes, special tokens."""

    def __init__(self, file_text: str) -> None:
        spec = json.loads(file_text)
        ids, symbols = spec["model"]["vocab"], byte_symbols()
        of_symbol = {s: b for b, s in symbols.items()}
        self.byte_ids = [ids[symbols[b]] for b in range(256)]
        #: (left id, right id) -> (rank of the merge, id of the merged token)
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[ids[left], ids[right]] = rank, ids[left + right]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens") or ()}
        size = max([*ids.values(), *self.special.values()]) + 1
        self.tokens = [b""] * size
        for token, i in ids.items():
            self.tokens[i] = bytes(of_symbol[c] for c in token)
        for token, i in self.special.items():
            self.tokens[i] = token.encode()


class TextEncoder:
    """Ids of whole texts, from a function that encodes distinct words.

    ``encode_words`` takes a list of words and returns all their ids one after
    another and the number of ids of each.
    """

    def __init__(self, special: dict[str, int],
                 encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> None:
        self.encode_words, self.special = encode_words, special
        self.special_pattern = re.compile(
            "(" + "|".join(re.escape(s) for s in sorted(special, key=len, reverse=True)) + ")") if special else None
        self.powers = Powers()
        self.classes = np.zeros(0x110000, np.uint8)
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.starts = self.lengths = np.empty(0, np.int64)

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` one after another, and the number of ids of each."""
        ids, counts, held, size = [], [], [], 0
        for text in texts:
            if held and size + len(text) > CHUNK_CHARS:
                self._flush(held, ids, counts)
                held, size = [], 0
            held.append(text)
            size += len(text)
        self._flush(held, ids, counts)
        return (np.concatenate(ids) if ids else np.empty(0, np.uint32),
                np.concatenate(counts) if counts else np.empty(0, np.int64))

    def _flush(self, texts: list[str], ids: list, counts: list) -> None:
        """Special tokens cut a text into pieces that are encoded by themselves."""
        if not texts:
            return
        if not self.special or not any(s in t for t in texts for s in self.special):
            out, n = self._pieces(texts)
        else:
            cut = [self.special_pattern.split(t) for t in texts]
            flat, n = self._pieces(["" if p in self.special else p for c in cut for p in c])
            parts, at = [], np.concatenate([[0], np.cumsum(n)])
            for k, piece in enumerate(p for c in cut for p in c):
                parts.append(np.array([self.special[piece]], np.uint32) if piece in self.special
                             else flat[at[k]:at[k + 1]])
            sizes = np.array([len(p) for p in parts])
            n = np.add.reduceat(sizes, np.cumsum([0] + [len(c) for c in cut[:-1]]))
            out = np.concatenate(parts)
        ids.append(out)
        counts.append(n)

    def _pieces(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = "".join(texts)
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
        if not joined:
            return np.empty(0, np.uint32), np.zeros(len(texts), np.int64)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        starts = self.word_starts(points, ends)
        up, down = self.powers.of(len(points))
        hashes = mix(np.add.reduceat((points + np.uint64(1)) * up, starts) * down[starts])
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.ids) > REMEMBERED_IDS:
            self.forget()
        keys = distinct.tolist()
        new = [k for k, h in enumerate(keys) if h not in self.known]
        if new:
            stops = np.append(starts[1:], len(points))
            at = first[new]
            self._remember([keys[k] for k in new],
                           [joined[a:b] for a, b in zip(starts[at].tolist(), stops[at].tolist())])
        slots = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[which]
        length = self.lengths[slots]
        ids = self.ids[ranges(self.starts[slots], length)]
        before = np.concatenate([[0], np.cumsum(length)])
        return ids, np.diff(before[np.searchsorted(starts, np.concatenate([[0], ends]))])

    def _remember(self, keys: list[int], words: list[str]) -> None:
        ids, lengths = self.encode_words(words)
        self.known.update(zip(keys, range(len(self.starts), len(self.starts) + len(keys))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])

    def _classes_of(self, points: np.ndarray) -> np.ndarray:
        found = self.classes[points]
        if not found.all():
            for p in np.unique(points[found == 0]).tolist():
                c = chr(p)
                self.classes[p] = (SPACE if regex.match(r"\s", c) else LETTER if regex.match(r"\p{L}", c)
                                   else NUMBER if regex.match(r"\p{N}", c) else OTHER)
            found = self.classes[points]
        return found

    def word_starts(self, points: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where the words of byte-level BPE begin.

        A word is a run of letters, of numbers or of other characters with the
        blank before it; white space is a word up to its last character; the
        English endings 's 't 'm 'd 're 've 'll stand by themselves.
        """
        kind = self._classes_of(points)
        last = ends[ends > 0] - 1
        before, after = np.zeros_like(kind), np.zeros_like(kind)
        before[1:], after[:-1] = kind[:-1], kind[1:]
        after[last] = 0
        first = last[:-1] + 1
        before[first[first < len(kind)]] = 0
        blank_before = np.zeros(len(kind), bool)
        blank_before[1:] = points[:-1] == BLANK
        blank_before &= before != 0
        space = kind == SPACE
        start = np.where(space, (before != SPACE) | ((after != SPACE) & (after != 0)),
                         (kind != before) & ~blank_before)
        marks = np.flatnonzero(start & (points == APOSTROPHE))
        if len(marks):
            stop = ends[np.searchsorted(ends, marks, "right")]
            padded = np.append(points, [0, 0])
            one = np.where(marks + 1 < stop, padded[marks + 1], 0)
            two = np.where(marks + 2 < stop, padded[marks + 2], 0)
            long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
            short = np.isin(one, [ord(c) for c in "stmd"])
            start[marks[short | long] + 1] = False
            after_it = marks + np.where(short, 2, 3)
            start[after_it[(short | long) & (after_it < stop)]] = True
        return np.flatnonzero(start)


def texts_of(column) -> list[str]:
    """An Arrow text column as a list, null as the empty text."""
    return [t or "" for t in column.to_pylist()]
