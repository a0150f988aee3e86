"""Token ids of whole texts, as little-endian unsigned 32-bit integers.

Byte-level BPE splits a text into words before it merges bytes, and a new word always begins where
white space follows other characters. A text can therefore be cut there, and each distinct piece
encoded once: a corpus has far fewer distinct pieces than words. The ids equal those of the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np

#: Unicode white space, as the tokenizer's split pattern understands it.
WHITE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
#: White space other than spaces and line feeds, of which the first four are ASCII.
OTHER_WHITE = WHITE.replace("\n", "").replace(" ", "")
#: Distinct pieces remembered per Python worker (about 150 bytes each), and as many older ones.
REMEMBERED = 800_000
#: Pieces encoded in one call.
JOINED = 200
#: Longer pieces are encoded but not remembered.
LONG_PIECE = 64


def tokenizer_file(path: str | None = None) -> str:
    """The given tokenizer file, or the byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def split_pieces(text: str) -> list[str]:
    """The text cut wherever white space follows other characters."""
    other = OTHER_WHITE[:4] if text.isascii() else OTHER_WHITE
    if "\0" in text or any(white in text for white in other):
        return PIECE.findall(text)
    cut = text.replace(" ", "\0 ").replace("\n", "\0\n")
    # no cut within white space
    return cut.replace(" \0", " ").replace("\n\0", "\n").split("\0")


class Encoder:
    """Encodes batches of texts with one tokenizer file."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.marks = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # in a byte-level vocabulary each character of a token stands for one byte
        vocabulary = self.tokenizer.get_vocab()
        self.widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.widths[[*vocabulary.values()]] = [len(token) for token in vocabulary]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text; a null text counts as empty. Texts with a special token in them are encoded whole."""
        texts = [text or "" for text in texts]
        marked = {i for i, text in enumerate(texts) if any(mark in text for mark in self.marks)}
        pieces = [[] if i in marked else split_pieces(text) for i, text in enumerate(texts)]
        missing = set(chain.from_iterable(pieces)).difference(self.known)
        again = missing.intersection(self.older)
        for piece in again:
            self.known[piece] = self.older[piece]
        missing -= again
        self._learn(missing)
        out = [b"".join(map(self.known.__getitem__, p)) for p in pieces]
        for i in marked:
            out[i] = np.array(self.tokenizer.encode(texts[i], add_special_tokens=False).ids, "<u4").tobytes()
        for piece in missing:
            if len(piece) > LONG_PIECE:
                del self.known[piece]
        if len(self.known) > REMEMBERED:  # pieces that go on occurring come back from the older ones
            self.known, self.older = {}, self.known
        return out

    def _learn(self, pieces: Iterable[str]) -> None:
        """Encode new pieces, many in one call where they can stand side by side without changing each other."""
        runs, alone = [], []
        for piece in pieces:
            (runs if piece and piece[0] in WHITE and piece[-1] not in WHITE else alone).append(piece)
        groups = [runs[i : i + JOINED] for i in range(0, len(runs), JOINED)] + [[piece] for piece in alone]
        found = self.tokenizer.encode_batch_fast(["".join(group) for group in groups], add_special_tokens=False)
        for group, encoding in zip(groups, found, strict=True):
            ids = np.array(encoding.ids, "<u4")
            ends = np.cumsum([len(piece.encode()) for piece in group])
            cuts = 4 * np.searchsorted(np.cumsum(self.widths[ids]), ends, side="right")
            data, start = ids.tobytes(), 0
            for piece, end in zip(group, cuts.tolist(), strict=True):
                self.known[piece] = data[start:end]
                start = end


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder per Python worker and tokenizer file."""
    return Encoder(path)
