"""Turn texts into token ids by looking up each word once.

Byte-pair tokenizers first split a text and never merge across those splits. So
the ids of a text are the ids of its words one after another, and a word needs
the tokenizer only the first time a worker meets it. Here the words of a batch
are found and hashed with NumPy and looked up in an open-addressing table of
known words; only new words go to the tokenizer.

The cuts are chosen so that every supported split pattern also splits there:

* between a run of white space and what stands before it;
* before the last white space character that precedes a word, since a space
  belongs to the word after it (other white space stands alone);
* between a letter and an ASCII punctuation mark other than the apostrophe.

A text holding any white space outside ASCII is given to the tokenizer whole.
Words are told apart by 64-bit hashes; with the million words that a table
holds, two of them share a hash with a probability of about 3e-8.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from revmine.llm.textbatch import mixed

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True
MARK = np.zeros(256, bool)
MARK[[x for x in range(33, 127) if not chr(x).isalnum() and chr(x) != "'"]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

RATE = 0x9E3779B97F4A7C15
BACK = pow(RATE, -1, 1 << 64)


class Powers:
    """Powers of an odd number and of its inverse modulo 2**64, as many as were needed so far."""

    def __init__(self):
        self.up = self.down = np.ones(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            n = max(n, 1 << 20)
            self.up, self.down = (np.cumprod(np.full(n, x, np.uint64)) for x in (RATE, BACK))
        return self.up, self.down


POWERS = Powers()


class Spans:
    """Hashes of spans of ``data``: 64 bits that depend on the bytes of a span alone, and never 0."""

    def __init__(self, data: np.ndarray):
        up, self.down = POWERS.upto(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64)) | np.uint64(1)


def rare_space(data: np.ndarray) -> np.ndarray:
    """Positions of white space characters outside ASCII."""
    lead = np.flatnonzero((data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3)))
    if not len(lead):
        return lead
    padded = np.append(data, np.zeros(2, np.uint8))
    a, b, c = padded[lead], padded[lead + 1], padded[lead + 2]
    general = (a == 0xE2) & (b == 0x80) & ((c <= 0x8A) | (c == 0xA8) | (c == 0xA9) | (c == 0xAF))
    return lead[((a == 0xC2) & ((b == 0x85) | (b == 0xA0))) | general | ((a == 0xE1) & (b == 0x9A) & (c == 0x80)) | ((a == 0xE2) & (b == 0x81) & (c == 0x9F)) | ((a == 0xE3) & (b == 0x80) & (c == 0x80))]


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the words of the texts between ``offsets`` begin; every text that isn't empty begins one."""
    n = len(data)
    space = SPACE[data]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    before, after = np.empty(n, bool), np.empty(n, bool)
    before[0], before[1:] = False, space[:-1]
    after[-1], after[:-1] = True, space[1:]
    after[np.append(begins[1:], n) - 1] = True
    letter = LETTER[data]
    latin = np.flatnonzero(data[:-1] == 0xC3)
    latin = latin[(data[latin + 1] != 0x97) & (data[latin + 1] != 0xB7)] + 1
    letter[latin] = True
    cut = space & ~(before & after)
    alone = before & ~space
    alone[1:] &= data[:-1] != 32
    cut |= alone
    cut[1:] |= letter[:-1] & MARK[data[1:]]
    odd = rare_space(data)
    if len(odd):
        for k in np.unique(np.searchsorted(offsets, odd, side="right") - 1):
            cut[offsets[k] : offsets[k + 1]] = False
    cut[begins] = True
    return np.flatnonzero(cut)


class WordCodec:
    """Ids of texts, by a table of the words met so far.

    ``encode`` takes a list of words as bytes and returns their lists of ids.
    ``bare`` drops the white space around words and lower-cases A-Z before
    looking them up, for tokenizers that do the same. The table starts anew when
    it holds ``room`` words.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]], bare: bool = False, room: int = 1_000_000):
        self.encode, self.bare, self.room = encode, bare, room
        self.slots = 1 << (2 * room - 1).bit_length()
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(self.slots, np.uint64)
        self.entry = np.zeros(self.slots, np.int32)
        self.begin, self.count = np.zeros(1 << 16, np.int32), np.zeros(1 << 16, np.int32)
        self.ids = np.zeros(1 << 18, np.uint32)
        self.words = self.used = 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The entry of each key, -1 if there is none."""
        found = np.full(len(keys), -1, np.int64)
        left, at = np.arange(len(keys)), keys.astype(np.int64) & (self.slots - 1)
        while len(left):
            there = self.keys[at]
            hit = there == keys[left]
            found[left[hit]] = self.entry[at[hit]]
            more = ~hit & (there != 0)
            left, at = left[more], (at[more] + 1) & (self.slots - 1)
        return found

    def learn(self, keys: np.ndarray, words: list[bytes]) -> None:
        lists = self.encode(words)
        counts = np.fromiter(map(len, lists), np.int64, len(lists))
        ids = np.fromiter((x for ids in lists for x in ids), np.uint32, int(counts.sum()))
        for name, size in (("begin", self.words + len(keys)), ("count", self.words + len(keys)), ("ids", self.used + len(ids))):
            if size > len(getattr(self, name)):
                old = getattr(self, name)
                new = np.zeros(max(size, 2 * len(old)), old.dtype)
                new[: len(old)] = old
                setattr(self, name, new)
        entries = np.arange(self.words, self.words + len(keys))
        self.count[entries], self.begin[entries] = counts, self.used + np.cumsum(counts) - counts
        self.ids[self.used : self.used + len(ids)] = ids
        self.words, self.used = self.words + len(keys), self.used + len(ids)
        left, at = np.arange(len(keys)), keys.astype(np.int64) & (self.slots - 1)
        while len(left):
            free = self.keys[at] == 0
            self.keys[at[free]] = keys[left[free]]  # of keys that meet in a slot one stays, the others move on
            own = self.keys[at] == keys[left]
            self.entry[at[own]] = entries[left[own]]
            left, at = left[~own], (at[~own] + 1) & (self.slots - 1)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts between ``offsets``, and the offset of each text's ids."""
        data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        if self.bare:
            data = LOWER[data]
        starts = word_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        first = np.searchsorted(starts, offsets)
        if self.bare:
            starts = starts + SPACE[data[starts]]
            ends = np.maximum(starts, ends)
        keys = Spans(data)(starts, ends)
        entries = self.find(keys)
        if (entries < 0).any():
            if self.words > self.room // 2 and self.words + int((entries < 0).sum()) > self.room:
                self.clear()
                entries[:] = -1
            new, at = np.unique(keys[entries < 0], return_index=True)
            at = np.flatnonzero(entries < 0)[at]
            text = data.tobytes()
            self.learn(new, [text[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
            entries = self.find(keys)
        counts = self.count[entries].astype(np.int64)
        upto = np.concatenate(([0], np.cumsum(counts)))
        source = np.repeat(self.begin[entries] - upto[:-1], counts) + np.arange(upto[-1])
        return self.ids[source], upto[first]
