"""Token ids of many texts at once, exactly as the tokenizers library gives them.

A byte-level BPE encodes each piece of its split pattern on its own. Cuts that are
certain to be such borders (before white space, between letters and punctuation) divide
a slice of texts into pieces; the library's model encodes each distinct piece once per
worker, and the ids of the texts are put together from these. Texts with special tokens
or with white space outside ASCII go through the library whole.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from geopulse.llm.words import Texts

_KEPT_PIECES = 500_000
_UNCOMMON_SPACE = r"[\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{180E}\x{2000}-\x{200D}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"
_LETTER, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_PUNCTUATION = bytes(np.flatnonzero(_MARK).tolist())
_NO_APOSTROPHE = _MARK.copy()
_NO_APOSTROPHE[39] = False


def _letters(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to an ASCII letter or to one of the accented letters from U+00C0 to U+027F."""
    lead = (data >= 0xC3) & (data <= 0xC9)
    signs = np.flatnonzero(data[:-1] == 0xC3)
    lead[signs[(data[signs + 1] & 0xDF) == 0x97]] = False  # the multiplication and division signs
    found = _LETTER[data] | lead
    found[1:] |= lead[:-1]
    return found


def expand(codes: np.ndarray, start: np.ndarray, length: np.ndarray, flat: np.ndarray) -> np.ndarray:
    """The stretches ``flat[start[c]:start[c] + length[c]]`` of all codes, one after the other."""
    sizes = length[codes]
    ends = np.cumsum(sizes)
    return flat[np.repeat(start[codes] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class Encoder:
    def __init__(self, file: str):
        from tokenizers import Tokenizer

        self._whole = Tokenizer.from_file(file)
        self._special = [token.content for token in self._whole.get_added_tokens_decoder().values()]
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in printable]
        self._letters = {b: b for b in printable} | {b: 256 + k for k, b in enumerate(hidden)}
        self.size = self._whole.get_vocab_size()
        self._forget()

    def _forget(self) -> None:
        self._codes: dict[bytes, int] = {}
        self._start, self._length, self._flat = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32))

    def _encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        """A piece of letters only or of punctuation only is not split further; others go through the split pattern."""
        encode, letters = self._whole.model.tokenize, self._letters
        texts = [piece.decode() for piece in pieces]
        single = [(text[1:] if text[0] == " " else text).isalpha() or not piece.translate(None, _PUNCTUATION) for piece, text in zip(pieces, texts, strict=True)]
        rest = iter(self._whole.encode_batch_fast([text for text, one in zip(texts, single, strict=True) if not one], add_special_tokens=False))
        return [[token.id for token in encode(piece.decode("latin-1").translate(letters))] if one else next(rest).ids
                for piece, one in zip(pieces, single, strict=True)]

    def _code(self, pieces: list[bytes]) -> np.ndarray:
        known = self._codes
        codes = np.array([known.get(piece, -1) for piece in pieces], np.int64)
        new = np.flatnonzero(codes < 0)
        if len(new):
            made = self._encode_pieces([pieces[k] for k in new])
            codes[new] = np.arange(len(known), len(known) + len(new))
            known.update(zip((pieces[k] for k in new), codes[new].tolist(), strict=True))
            length = np.array([len(ids) for ids in made], np.int64)
            self._start = np.concatenate([self._start, len(self._flat) + np.cumsum(length) - length])
            self._length = np.concatenate([self._length, length])
            self._flat = np.concatenate([self._flat, np.fromiter((k for ids in made for k in ids), np.uint32, int(length.sum()))])
        return codes

    def encode(self, column: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each closed by ``end``, and the bounds of each text in them."""
        if len(self._codes) > _KEPT_PIECES:
            self._forget()
        column = pc.fill_null(column, "")
        whole = pc.match_substring_regex(column, _UNCOMMON_SPACE)
        for token in self._special:
            whole = pc.or_(whole, pc.match_substring(column, token))
        texts = Texts(pc.if_else(whole, "", column))
        data, white = texts.data, texts.white
        cut = np.zeros(len(data) + 1, bool)
        if len(data):
            letter = _letters(data)
            cut[1:-1] = (white[1:] & ~white[:-1]) | (letter[:-1] & _MARK[data[1:]]) | (_NO_APOSTROPHE[data[:-1]] & letter[1:])
        cut[texts.offsets] = True
        cuts = np.flatnonzero(cut)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]).dictionary_encode()
        codes = self._code(pieces.dictionary.to_pylist())[pieces.indices.to_numpy()]
        ids = expand(codes, self._start, self._length, self._flat)
        bounds = np.concatenate([[0], np.cumsum(self._length[codes])])[np.searchsorted(cuts, texts.offsets)]
        rows = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        if len(rows):
            parts = np.split(ids, bounds[1:-1])
            for row, found in zip(rows, self._whole.encode_batch_fast(column.take(pa.array(rows)).to_pylist(), add_special_tokens=False), strict=True):
                parts[row] = np.array(found.ids, np.uint32)
            ids = np.concatenate(parts)
            bounds = np.concatenate([[0], np.cumsum([len(part) for part in parts])])
        return np.insert(ids, bounds[1:], end), bounds + np.arange(len(bounds))


@lru_cache(maxsize=1)
def _encoder(file: str) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
    return Encoder(file)


def encoder(name: str, folder: str | None) -> Encoder:
    """The worker's encoder for a vocabulary file in ``folder``, by default TOKENIZER_DIR."""
    return _encoder(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def split_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per stretch of the array."""
    data = np.ascontiguousarray(values)
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64) * data.itemsize), pa.py_buffer(data)]) \
        .cast(pa.binary())
