"""Tokenize whole batches of texts with a stored byte-level BPE tokenizer.

Byte-level BPE cuts a text into pieces (mostly words) and encodes each on its own, so a
worker keeps the ids of pieces it has met and hands only new ones to the tokenizer.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa

from tillscore.llm.symbols import BYTE_CODES, Rolling, flat

CACHE = 4_000_000  # pieces a worker remembers before it starts afresh


def _bytes(text: bytes) -> np.ndarray:
    mask = np.zeros(256, bool)
    mask[list(text)] = True
    return mask


BLANK = _bytes(bytes(range(33)) + b"\x7f")  # white space, and control characters to be safe
WIDE_BLANK = _bytes(b"\xc2\xe1\xe2\xe3")  # lead bytes of characters that may be white space
LETTER = _bytes(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
SIGN = _bytes(b"\x97\xb7")  # the second bytes of the multiplication and division signs
MARK = _bytes(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")  # not the apostrophe, which joins contractions


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where the tokenizer surely starts a new piece; some real ones may be left out."""
    n = len(data)
    start = np.zeros(n, bool)
    if n:
        blank, wide = BLANK[data], WIDE_BLANK[data]
        solid_before = np.zeros(n, bool)
        solid_before[1:] = ~blank[:-1]
        solid_before[2:] &= ~wide[:-2]
        solid_before[3:] &= ~wide[:-3]
        solid = ~blank & ~wide
        solid_after = np.zeros(n, bool)
        solid_after[:-1] = solid[1:]
        start |= (data == 0x20) & (solid_before | solid_after)
        lone_break = (data == 0x0A) & solid_before
        start |= lone_break
        start[1:] |= lone_break[:-1] & solid[1:]
        letter = LETTER[data]
        letter[1:] |= (data[:-1] == 0xC3) & ~SIGN[data[1:]]  # accented Latin letters
        start[1:] |= letter[:-1] & MARK[data[1:]]
        start[offsets[:-1][offsets[:-1] < n]] = True
    return np.flatnonzero(start)


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every span, one span after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class Encoder:
    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("ids are kept in 16 bits; this tokenizer has more")
        self.clear()

    def clear(self) -> None:
        self.codes = np.zeros(0, np.uint64)  # of known pieces, in order; the next two belong to them
        self.begin = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint16)

    def learn(self, codes: np.ndarray, pieces: list[str]) -> None:
        if len(self.codes) + len(codes) > CACHE:
            self.clear()
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int32, len(found))
        begin = len(self.ids) + np.cumsum(sizes, dtype=np.int64) - sizes
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.uint16, int(sizes.sum()))])
        order = np.argsort(codes)
        at = np.searchsorted(self.codes, codes[order])
        self.codes = np.insert(self.codes, at, codes[order])
        self.begin = np.insert(self.begin, at, begin[order])
        self.size = np.insert(self.size, at, sizes[order])

    def known(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each code stands among the known pieces, and whether it does."""
        if not len(self.codes):
            return np.zeros(len(codes), np.int64), np.zeros(len(codes), bool)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return at, self.codes[at] == codes

    def encode(self, texts: pa.Array | pa.ChunkedArray, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array and each text's offsets; `end` is appended to every text."""
        data, offsets = flat(texts)
        starts = piece_starts(data, offsets)
        stops = np.append(starts[1:], len(data))
        codes = Rolling(BYTE_CODES[data]).spans(starts, stops)
        number, distinct = pd.factorize(codes)
        at, there = self.known(distinct)
        if not there.all():
            if len(self.codes) + len(distinct) > CACHE:
                self.clear()
                there[:] = False
            first = np.empty(len(distinct), np.int64)
            first[number[::-1]] = np.arange(len(number))[::-1]
            new = np.flatnonzero(~there)
            raw = data.tobytes()
            self.learn(distinct[new], [raw[a:b].decode() for a, b in zip(starts[first[new]].tolist(), stops[first[new]].tolist())])
            at, _ = self.known(distinct)
        sizes = self.size[at][number].astype(np.int64)
        ids = self.ids[ragged(self.begin[at][number], sizes)].astype(np.uint32)
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, offsets)]
        if end is not None:
            ids = np.insert(ids, ends[1:], end)
            ends = ends + np.arange(len(ends))
        return ids, ends


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This worker's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
