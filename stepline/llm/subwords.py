"""Whole texts to byte-level BPE ids, with the ids of repeated words remembered.

The tokenizer splits a text before it applies any merge, and always splits where white space
begins.  So the ids of a text are those of its words in a row, each with the white space
before it.  The distinct words of many texts are looked up or encoded once, and the ids of
all texts are then put together by array operations.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa

from stepline.llm.text import SPACE, mix, odd_constants, span_hashes, utf8

JOINED = 200
WHITE_PAIRS = {0xC2: [0x85, 0xA0]}
WHITE_TRIPLES = {
    0xE1: [(0x9A, 0x80)],
    0xE2: [*((0x80, x) for x in range(0x80, 0x8B)), (0x80, 0xA8), (0x80, 0xA9), (0x80, 0xAF), (0x81, 0x9F)],
    0xE3: [(0x80, 0x80)],
}
ANY_BYTE = odd_constants(256, 17)
KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def white_bytes(data: np.ndarray) -> np.ndarray:
    """Which bytes of the UTF-8 data belong to white space, beyond ASCII too."""
    white = SPACE[data]
    for lead, seconds in WHITE_PAIRS.items():
        at = np.flatnonzero(data[:-1] == lead)
        at = at[np.isin(data[at + 1], seconds)]
        white[at] = white[at + 1] = True
    for lead, rests in WHITE_TRIPLES.items():
        at = np.flatnonzero(data[:-2] == lead)
        at = at[np.isin(data[at + 1].astype(np.int64) * 256 + data[at + 2], [a * 256 + b for a, b in rests])]
        white[at] = white[at + 1] = white[at + 2] = True
    return white


def piece_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Three numbers for each piece of the data: a hash of the other two, and its first 16 bytes.

    The second of these numbers also takes in the bytes of a longer piece.
    """
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    window = np.ndarray(len(data) + 9, "<u8", padded, 0, (1,))
    lengths = ends - starts
    first = window[starts] & KEEP[np.minimum(lengths, 8)]
    second = window[np.minimum(starts + 8, len(data))] & KEEP[np.clip(lengths - 8, 0, 8)]
    long = np.flatnonzero(lengths > 16)
    if len(long):
        second[long] = mix(second[long] + span_hashes(data, starts[long], ends[long], ANY_BYTE))
    factors = odd_constants(2, 19)
    return np.stack([mix(mix(first * factors[0]) + second * factors[1]), first, second])


class Words:
    """The ids of words, by the words' keys in order.  ``places`` and ``sizes`` say where in ``ids`` they are."""

    def __init__(self):
        self.keys = np.zeros((3, 0), np.uint64)
        self.places = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Where each word is, or -1."""
        if not self.keys.shape[1]:
            return np.full(keys.shape[1], -1)
        at = np.minimum(np.searchsorted(self.keys[0], keys[0]), self.keys.shape[1] - 1)
        return np.where((self.keys[:, at] == keys).all(axis=0), at, -1)

    def add(self, keys: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        at = np.searchsorted(self.keys[0], keys[0])
        self.places = np.insert(self.places, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.keys = np.insert(self.keys, at, keys, axis=1)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.ids = np.concatenate([self.ids, ids])


class SubwordEncoder:
    """Encodes with a tokenizers file, special tokens in a text included, as the library does by default.

    Up to about ``remembered`` words are kept, at some 50 bytes each.
    """

    _loaded: dict[str, SubwordEncoder] = {}

    def __init__(self, tokenizer_file: str, remembered: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self.tokenizer.get_vocab()
        self.id_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        # Byte-level tokens are spelled with one character for every byte.
        self.id_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.remembered = remembered
        self.words = Words()

    @classmethod
    def load(cls, tokenizer_file: str) -> SubwordEncoder:
        """The encoder of this worker process for that file."""
        if tokenizer_file not in cls._loaded:
            cls._loaded[tokenizer_file] = cls(tokenizer_file)
        return cls._loaded[tokenizer_file]

    def ids_of(self, texts: list[bytes]) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return np.array(list(chain.from_iterable(x.ids for x in found)), np.uint32)

    def encode_words(self, words: list[bytes], apart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each word, and all ids in a row.

        Words are encoded many at a time, as the split before a space keeps them apart; the
        bytes that the ids stand for then tell where a word ends.  Those marked ``apart`` do
        not begin with white space or hold nothing else, and stand alone.
        """
        groups: list[bytes] = []
        alone = [-1, *np.flatnonzero(apart).tolist(), len(words)]
        for before, after in zip(alone[:-1], alone[1:], strict=True):
            groups += [b"".join(words[i : min(i + JOINED, after)]) for i in range(before + 1, after, JOINED)]
            groups += words[after : after + 1]
        ids = self.ids_of(groups)
        ends = np.searchsorted(np.cumsum(self.id_bytes[ids]), np.cumsum(list(map(len, words)))) + 1
        return np.diff(ends, prepend=0), ids

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each followed by the end id, and the texts' n + 1 bounds.

        NULL counts as empty.
        """
        data, offsets = utf8(texts)
        if not len(data):
            return np.full(len(texts), end_id, np.uint32), np.arange(len(texts) + 1)
        white = white_bytes(data)
        first = white.copy()
        first[1:] &= ~white[:-1]
        first[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(data))
        keys = piece_keys(data, starts, ends)
        _, shown, which = np.unique(keys[0], return_index=True, return_inverse=True)
        new = shown[self.words.find(keys[:, shown]) < 0]
        if len(new):
            if self.words.keys.shape[1] + len(new) > self.remembered:
                self.words, new = Words(), shown
            whole = data.tobytes()
            words = [whole[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
            self.words.add(keys[:, new], *self.encode_words(words, ~white[starts[new]] | white[ends[new] - 1]))
        place = self.words.find(keys[:, shown])[which]
        lengths = self.words.sizes[place]
        before = np.concatenate([[0], np.cumsum(lengths)])
        bounds = before[np.searchsorted(starts, offsets)] + np.arange(len(offsets))
        out = np.full(bounds[-1], end_id, np.uint32)
        inside = np.ones(len(out), bool)
        inside[bounds[1:] - 1] = False
        out[inside] = self.words.ids[np.arange(before[-1]) + np.repeat(self.words.places[place] - before[:-1], lengths)]
        return out, bounds


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
