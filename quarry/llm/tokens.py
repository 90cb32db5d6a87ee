"""Token ids of whole texts, encoding every distinct word once.

A byte-level BPE vocabulary with the usual split pattern never merges across
the blanks between words, nor between a letter and a comma, full stop or blank
after it. So a text's ids are the ids of such pieces in a row. Each worker keeps
the pieces that it has encoded, as bytes ready to be joined. Words of Latin letters,
most of all pieces, need no splitting and go to the vocabulary's model at once.
A text that spells out a special token is encoded whole.
"""

from __future__ import annotations

import re
from array import array
from itertools import chain

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Unicode white space as the vocabulary's split pattern has it.
BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PIECE = re.compile(rf" ?[{LETTERS}]++(?=[{BLANK}.,]|\Z)"
                   rf"| ?[^{BLANK}]++|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]")
WORD = re.compile(rf" ?[{LETTERS}]+")
# Pieces kept at most per worker, about 250 bytes each; then it starts anew.
KEPT = 600_000


class Encoder:
    """Encodes texts to little-endian 32-bit ids."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.model._resize_cache(0)  # a piece comes only once
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.line = self._ids(["\n"])[0]
        # How the vocabulary writes the bytes of a blank and of each letter.
        write = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.written = {ord(c): write(c)[0][0] for c in map(chr, range(256)) if c == " " or WORD.fullmatch(c)}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in
                self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces, those with signs many in one call: one per line, as a line feed stays a token of its own."""
        model, words = self.tokenizer.model.tokenize, []
        for p in pieces:
            if WORD.fullmatch(p):
                self.known[p] = array("I", [t.id for t in model(p.translate(self.written))]).tobytes()
            elif p.strip() and "\n" not in p:
                words.append(p)
            else:
                self.known[p] = self._ids([p])[0].tobytes()
        for i in range(0, len(words), 20_000):
            part = words[i:i + 20_000]
            ids = self._ids(["\n".join(part)])[0]
            cuts = np.flatnonzero(ids == self.line[0])
            data = ids.tobytes()
            starts, ends = [0, *(4 * cuts + 4).tolist()], [*(4 * cuts).tolist(), len(data)]
            self.known.update((p, data[a:b]) for p, a, b in zip(part, starts, ends, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, four bytes an id."""
        if len(self.known) > KEPT:
            self.known.clear()
        whole = {t: self._ids([t])[0].tobytes() for t in texts if any(x in t for x in self.special)}
        split = [() if t in whole else PIECE.findall(t) for t in texts]
        self._learn(list(set(chain.from_iterable(split)).difference(self.known)))
        return [whole[t] if t in whole else b"".join(map(self.known.__getitem__, s)) for t, s in zip(texts, split)]


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This worker's encoder for a vocabulary file."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
