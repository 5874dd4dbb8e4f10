"""Token ids of many texts at once, for tokenizers that split at white space and drop it.

Texts repeat their words, so each distinct piece is tokenized once and its ids
are copied from a table. Pieces of ASCII and common Latin letters, digits and
punctuation are cut with numpy; any other word goes to the tokenizer whole.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pitwall.llm.textbytes import LOWER, row_bounds, span_hashes, spans, text_slices

SPACE, LETTER, DIGIT, MARK, OTHER = range(5)
KIND = np.full(256, OTHER, dtype=np.uint8)
KIND[33:127] = MARK
KIND[[*range(65, 91), *range(97, 123)]] = LETTER
KIND[48:58] = DIGIT
KIND[[9, 10, 11, 12, 13, 32]] = SPACE
#: An apostrophe may start a contraction, and "<" a special token.
KIND[[39, 60]] = OTHER
#: Pieces whose ids are kept at a time.
KEPT = 200_000

#: The characters that stand for bytes in a byte-level vocabulary: printable ones for themselves.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = {b: b for b in _PRINTABLE} | {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}

PROBE = "Été NAÏVE, l'été: don't stop42 (ok)... x<|endoftext|>y ÀÈ×÷ß 3.14%% Σας ﬁ á e-mail@x.org"


def _pieces(data: np.ndarray, offsets: np.ndarray, plain: bool) -> tuple[np.ndarray, ...]:
    """Lower-cased bytes, and starts, ends and kinds of the pieces of each row."""
    kind, low = KIND[data], LOWER[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)
    after = data[lead + 1]
    letter = (after != 0x97) & (after != 0xB7)
    kind[lead] = kind[lead + 1] = np.where(letter, LETTER, OTHER)
    low[lead + 1] = np.where(letter & (after < 0x9F), after + 32, after)
    starts, ends = spans(kind != SPACE, offsets)
    odd = np.concatenate([[0], np.cumsum(kind == OTHER)])
    whole = (odd[ends] > odd[starts]) | (not plain)
    step = np.zeros(len(data) + 1, dtype=np.int8)
    step[starts[whole]] += 1
    step[ends[whole]] -= 1
    inside = np.cumsum(step[:-1]).astype(bool)
    low = np.where(inside, data, low)
    kind[inside] = OTHER
    first = np.zeros(len(data) + 1, dtype=bool)
    first[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == DIGIT)
    first[starts] = True
    first[ends] = True
    at = np.flatnonzero(first)
    at = at[at < len(data)]
    until = np.append(at[1:], len(data))
    word = kind[at] != SPACE
    return low, at[word], until[word], kind[at[word]]


class TextEncoder:
    """Encodes Arrow text arrays with the tokenizer described by `definition` (its JSON)."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.clear()
        wanted = self.tokenizer.encode(PROBE, add_special_tokens=False).ids
        for self.plain in (True, False):
            if next(self.encode(pa.array([PROBE]))).tolist() == wanted:
                return
        raise ValueError("this tokenizer's ids depend on the white space between words")

    def clear(self) -> None:
        #: Each known piece's place in `ends`; its ids end there in `ids`, after those of the piece before.
        self.known: dict[int, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def _ids(self, piece: bytes, kind: int) -> list[int]:
        if kind == OTHER:
            return self.tokenizer.encode(piece.decode(), add_special_tokens=False).ids
        return [t.id for t in self.tokenizer.model.tokenize(piece.decode("latin-1").translate(BYTE_CHARS))]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; none for a null text."""
        for first, end, data, offsets in text_slices(texts):
            if not len(data):
                yield from (np.zeros(0, np.uint32) for _ in range(end - first))
                continue
            if len(self.known) > KEPT:
                self.clear()
            low, starts, ends, kinds = _pieces(data, offsets, self.plain)
            piece, at, which = np.unique(span_hashes(low, starts, ends), return_index=True, return_inverse=True)
            places = []
            for h, i in zip(piece.tolist(), at.tolist()):
                place = self.known.get(h)
                if place is None:
                    place = self.known[h] = len(self.ends)
                    self.ids.extend(self._ids(low[starts[i] : ends[i]].tobytes(), kinds[i]))
                    self.ends.append(len(self.ids))
                places.append(place)
            place = np.array(places, dtype=np.int64)
            begin, size = np.array(self.ends)[place - 1], np.diff(self.ends, prepend=0)[place]
            length = size[which]
            total = np.concatenate([[0], np.cumsum(length)])
            flat = np.array(self.ids)[np.repeat(begin[which] - total[:-1], length) + np.arange(total[-1])]
            row = total[row_bounds(starts, offsets)]
            for i in range(end - first):
                yield flat[row[i] : row[i + 1]]
