"""Byte-pair token ids of whole Arrow batches, encoding each distinct word once.

The tokenizer splits text before every single blank that a visible character follows, so the text between two such
places always has the same ids.  Each worker remembers the ids of those pieces by hash and passes only new ones to the
tokenizers library, joined into one string; the known byte length of every id tells where each piece's ids end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ledgerlens.llm.text_arrays import span_hashes, text_bytes

REMEMBERED_IDS = 4_000_000
_encoders: dict[str, PieceEncoder] = {}


def _byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones themselves, the rest from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class PieceEncoder:
    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        vocabulary = self.tokenizer.get_vocab()
        self.id_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.id_bytes[i] = len(token.encode()) if token in self.special else len(token)
        follows = np.zeros(256, bool)
        follows[0x21:0x7F] = True
        follows[0xC3:0xF5] = True
        follows[[0xE1, 0xE2, 0xE3]] = False  # some of these begin a wide blank
        self.follows = follows
        self._forget()

    def _forget(self) -> None:
        self.keys, self.first, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> None:
        """Encode the given distinct pieces and remember their ids."""
        order = np.argsort(raw[starts] != 0x20, kind="stable")
        starts, ends, keys = starts[order], ends[order], keys[order]
        inner = int(np.searchsorted(raw[starts] != 0x20, True))
        sizes = ends - starts
        joined = np.concatenate([raw[a:b] for a, b in zip(starts[:inner], ends[:inner], strict=True)] or [raw[:0]])
        ids = np.array(self._encode(joined.tobytes().decode()), np.uint32)
        place = np.searchsorted(np.cumsum(self.id_bytes[ids]), np.cumsum(sizes[:inner]), side="left") + 1
        counts = np.diff(place, prepend=0)
        alone = [self._encode(raw[a:b].tobytes().decode()) for a, b in zip(starts[inner:], ends[inner:], strict=True)]
        counts = np.concatenate([counts, np.array([len(x) for x in alone], np.int64)])
        ids = np.concatenate([ids, *(np.array(x, np.uint32) for x in alone)])
        first, order = len(self.ids) + np.cumsum(counts) - counts, np.argsort(keys)
        at = np.searchsorted(self.keys, keys[order])
        self.keys, self.first = np.insert(self.keys, at, keys[order]), np.insert(self.first, at, first[order])
        self.count, self.ids = np.insert(self.count, at, counts[order]), np.concatenate([self.ids, ids])

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids if text else []

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and the number of ids before each text (one entry more than texts)."""
        raw, offsets = text_bytes(texts)
        if not len(raw):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        cut = np.zeros(len(raw) + 1, bool)
        cut[:-2] = (raw[:-1] == 0x20) & self.follows[raw[1:]]
        cut[offsets] = True
        cut[-1] = False
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(raw))
        hashes = span_hashes(raw, starts, ends)
        keys, where, back = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.ids) > REMEMBERED_IDS:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        if new.any():
            self._learn(raw, starts[where[new]], ends[where[new]], keys[new])
            at = np.searchsorted(self.keys, keys)
        first, count = self.first[at][back], self.count[at][back]
        before = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(first - before[:-1], count) + np.arange(before[-1])]
        return ids, before[np.searchsorted(starts, offsets)]


def encoder(path: str) -> PieceEncoder:
    """This worker's encoder for a tokenizer file, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]
