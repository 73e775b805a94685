"""Token ids of whole texts at the price of one library call per new word.

Both vocabularies cut texts before white space at the latest, so a text's ids are those of its white-space separated
pieces, one after the other. Each worker keeps the ids of pieces it has met; new pieces of a batch go to the tokenizers
library together, set apart by the vocabulary's end-of-text token. Texts in which white space is not a safe cut are
encoded whole.
"""

from __future__ import annotations

import os
import re
from itertools import repeat

import numpy as np

# White space that a run of white space could reach across a cut: after a space or line break, or of unusual kinds.
_UNSAFE = re.compile(rb"[ \n][\x00-\x20]|[\x00-\x09\x0b-\x1f]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
_PIECES_KEPT = 1_500_000


class TextEncoder:
    """Encodes UTF-8 texts with a tokenizers file, without added special tokens, truncation or padding."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.mark = "<|endoftext|>"
        self.mark_id = self.tokenizer.token_to_id(self.mark)
        self.spaced = self._ids("a b") != self._ids("a") + self._ids("b")
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _forget(self) -> None:
        self.places: dict[bytes, int] = {}
        self.flat = np.zeros(1 << 20, np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self.used = 0
        self.first = np.zeros(_PIECES_KEPT, np.int64)
        self.size = np.zeros(_PIECES_KEPT, np.int64)

    def _pieces(self, text: bytes) -> list[bytes] | None:
        """The text's pieces; None if it must be encoded whole."""
        if b"<|" in text:
            return None
        if not self.spaced:
            return text.lower().split()
        if _UNSAFE.search(text):
            return None
        pieces = text.replace(b"\n", b" \n").split(b" ")
        if pieces[0]:
            pieces[0] = b"\t" + pieces[0]  # the only piece without white space before it
        else:
            del pieces[0]  # the text begins with white space, which its first piece stands for
        return pieces

    def _literal(self, piece: bytes) -> str:
        if piece[:1] == b"\n":
            return piece.decode("utf-8")
        return piece[1:].decode("utf-8") if piece[:1] == b"\t" else " " + piece.decode("utf-8")

    def _learn(self, pieces: list[bytes]) -> None:
        if self.spaced:
            joined = self.mark.join(map(self._literal, pieces))
        else:
            joined = self.mark.encode().join(pieces).decode("utf-8")
        ids = np.array(self._ids(joined), self.flat.dtype)
        ends = np.append(np.flatnonzero(ids == self.mark_id), len(ids))
        starts = np.append(0, ends[:-1] + 1)
        while self.used + len(ids) > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        self.flat[self.used : self.used + len(ids)] = ids
        n = len(self.places)
        self.first[n : n + len(pieces)] = self.used + starts
        self.size[n : n + len(pieces)] = ends - starts
        self.places.update(zip(pieces, range(n, n + len(pieces))))
        self.used += len(ids)

    def encode(self, text: bytes | None) -> np.ndarray:
        """The text's ids; none for no text."""
        if not text:
            return self.flat[:0]
        pieces = self._pieces(text)
        if pieces is None or len(pieces) > _PIECES_KEPT // 2:
            return np.array(self._ids(text.decode("utf-8")), self.flat.dtype)
        at = np.fromiter(map(self.places.get, pieces, repeat(-1)), np.int64, len(pieces))
        missing = np.flatnonzero(at < 0)
        if len(missing):
            new = list({pieces[k] for k in missing.tolist()})
            if len(new) + len(self.places) > _PIECES_KEPT:
                self._forget()
                return self.encode(text)
            self._learn(new)
            at[missing] = [self.places[pieces[k]] for k in missing.tolist()]
        size = self.size[at]
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ends) else 0
        return self.flat[np.repeat(self.first[at] - ends + size, size) + np.arange(total)]


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The process's encoder for a tokenizer file, made on first use and kept by reused workers."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]
