"""Token counts of whole texts from a tokenizer compiled to a finite-state transducer.

Byte-pair merging looks at a whole word at once, but the tokens of each prefix follow
from shorter prefixes: the last token of a prefix is the one vocabulary piece that ends
there and stays next to the last token before it. What a prefix can still change is
therefore finite: the places in its tail where a longer piece could begin, each with the
last token and the relative count there. These are the states; a transition reads one
character and carries by how many tokens the count changes (it can fall when pieces
merge). States and transitions are compiled from the vocabulary when a text first needs
them and kept for the life of the worker.

A slice of texts is cut into equal chunks that advance together, one character of every
chunk at a time. No piece runs over the start of a word, so a chunk that holds a word
start maps every entry state to the same exit state. Chunks inside one long word get maps
from entry state to exit state and token count, equal chunks a common one. A scan composes
these maps; entry states that it meets for the first time are followed through all their
chunks together, after which it runs again. Most chunks forget their entry state, so very
long unbroken texts take a few such rounds.

Null and empty texts have no tokens; repeated rows are counted alike.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm.tables import documents
from geopulse.llm.words import slices

LONGEST = 4096
CHUNK = 512
SPACE = "▁"  # how the vocabulary writes a space
_WORD_START = 0x110000  # read for a space that begins a word
_OUTSIDE, _AFTER_SPACE = 0, 1  # states: before the first word start of a chunk; after one
_MOST_TRANSITIONS = 1 << 22


class Transducer:
    """The compiled part of a sentencepiece BPE vocabulary with byte fallback."""

    def __init__(self, model_file: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [self._model.id_to_piece(k) for k in range(self._model.get_piece_size())
                  if not (self._model.is_control(k) or self._model.is_unknown(k) or self._model.is_byte(k))]
        self._ids = {p: self._model.piece_to_id(p) for p in pieces}
        self._openings = {p[:k] for p in pieces for k in range(len(p) + 1)}
        self._together: dict[tuple[str, str], bool] = {}
        self._lead = self._model.encode("\n")
        self._forget()

    def _forget(self) -> None:
        """Start over with the fixed states; also bounds the memory of a worker."""
        self._states: list[tuple] = [(), (SPACE, ((0, None, -1), (1, SPACE, 0)))]
        self._numbers = {state: k for k, state in enumerate(self._states)}
        self._keys = np.full(1 << 20, -1, np.int64)
        self._values = np.zeros(1 << 20, np.int32)
        self._held = 0

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether the tokenizer leaves the two pieces next to each other as they are."""
        known = self._together.get((left, right))
        if known is None:
            found = self._model.encode("\n" + (left + right).replace(SPACE, " "))
            known = self._together[left, right] = found == [*self._lead, self._ids[left], self._ids[right]]
        return known

    def _next(self, state: int, code: int) -> tuple[int, int]:
        """The state after one more character, and the change of the token count."""
        if code == _WORD_START:
            return _AFTER_SPACE, 1
        if state == _OUTSIDE:
            return _OUTSIDE, 0
        char = chr(code)
        if char not in self._ids:  # written as its bytes; nothing merges with them
            return self._number(("", ((0, None, 0),))), len(char.encode("utf-8", "surrogatepass"))
        tail, places = self._states[state]
        longer = tail + char
        for at, last, count in places:
            piece = longer[at:]
            if piece in self._ids and (last is None or self._stay_apart(last, piece)):
                change = count + 1
                break
        else:
            raise ValueError(f"no token ends {longer!r}")
        left = [(at, last, count - change) for at, last, count in places if longer[at:] in self._openings]
        left.append((len(longer), piece, 0))
        cut = left[0][0]
        return self._number((longer[cut:], tuple((at - cut, last, count) for at, last, count in left))), change

    def _number(self, state: tuple) -> int:
        number = self._numbers.setdefault(state, len(self._states))
        if number == len(self._states):
            self._states.append(state)
        return number

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - len(self._keys).bit_length() + 1)).astype(np.int64)

    def _put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Open addressing: each key goes to the first free slot from its own on."""
        slots, mask = self._slots(keys), len(self._keys) - 1
        while len(keys):
            free = np.flatnonzero(self._keys[slots] == -1)
            chosen, first = np.unique(slots[free], return_index=True)
            self._keys[chosen], self._values[chosen] = keys[free[first]], values[free[first]]
            rest = np.ones(len(keys), bool)
            rest[free[first]] = False
            keys, values, slots = keys[rest], values[rest], (slots[rest] + 1) & mask

    def _compile(self, keys: np.ndarray) -> None:
        made = [self._next(int(key) >> 21, int(key) & 0x1FFFFF) for key in keys]
        values = np.array([(state << 8) | (change + 64) for state, change in made], np.int32)
        self._held += len(keys)
        if 2 * self._held > len(self._keys):
            old = self._keys >= 0
            keys, values = np.concatenate([self._keys[old], keys]), np.concatenate([self._values[old], values])
            self._keys, self._values = np.full(4 * len(self._keys), -1, np.int64), np.zeros(4 * len(self._values), np.int32)
        self._put(keys, values)

    def step(self, states: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Advance many states by a character each; also returns the changes of their counts."""
        keys = (states.astype(np.int64) << 21) | codes
        slots, mask = self._slots(keys), len(self._keys) - 1
        found = self._keys[slots]
        values = self._values[slots]
        wrong = np.flatnonzero(found != keys)
        while len(wrong):
            new = wrong[found[wrong] == -1]
            if len(new):
                self._compile(np.unique(keys[new]))
                slots[wrong], mask = self._slots(keys[wrong]), len(self._keys) - 1
            else:
                slots[wrong] = (slots[wrong] + 1) & mask
            found[wrong], values[wrong] = self._keys[slots[wrong]], self._values[slots[wrong]]
            wrong = wrong[found[wrong] != keys[wrong]]
        return values >> 8, (values & 255) - 64

    def _cross_words(self, grid: np.ndarray, inner: np.ndarray, states: np.ndarray, totals: np.ndarray) -> None:
        """Sets the exit states and token counts of the chunks ``inner``, which lie inside one word each."""
        contents: dict[bytes, int] = {}
        kinds = [contents.setdefault(grid[chunk].tobytes(), len(contents)) for chunk in inner]
        samples = np.zeros(len(contents), np.int64)
        samples[kinds] = inner
        fresh = self._number(("", ((0, None, 0),)))
        maps: list[dict[int, tuple[int, int]]] = [{} for _ in contents]
        asked = {(kind, fresh) for kind in kinds}
        while asked:
            pairs = np.array(sorted(asked))
            current, count = pairs[:, 1].astype(np.int32), np.zeros(len(pairs), np.int64)
            for codes in np.ascontiguousarray(grid[samples[pairs[:, 0]]].T):
                current, change = self.step(current, codes)
                count += change
            for (kind, entry), *found in zip(pairs.tolist(), current.tolist(), count.tolist(), strict=True):
                maps[kind][entry] = tuple(found)
            asked = set()
            for chunk, kind in zip(inner.tolist(), kinds, strict=True):
                entry = int(states[chunk - 1])
                if entry not in maps[kind]:
                    asked.add((kind, entry))
                    entry = fresh  # most likely the exit is the same
                states[chunk], totals[chunk] = maps[kind][entry]

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        if self._held > _MOST_TRANSITIONS:
            self._forget()
        plain = [SPACE + text if text else "" for text in texts.to_pylist()]
        codes = np.frombuffer("".join(plain).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        bounds = np.concatenate([[0], np.cumsum([len(text) for text in plain])])
        if not len(codes):
            return np.zeros(len(plain), np.int64)
        codes[codes == 32] = ord(SPACE)
        space = codes == ord(SPACE)
        starts = space.copy()
        starts[1:] &= ~space[:-1]
        starts[bounds[:-1][np.diff(bounds) > 0]] = True
        codes[starts] = _WORD_START
        chunks = -(-len(codes) // CHUNK)
        grid = np.full(chunks * CHUNK, _WORD_START, np.int64)
        grid[:len(codes)] = codes
        grid = grid.reshape(chunks, CHUNK)
        columns = np.ascontiguousarray(grid.T)
        changes = np.zeros((CHUNK, chunks), np.int8)
        states = np.zeros(chunks, np.int32)
        for k in range(CHUNK):
            states, changes[k] = self.step(states, columns[k])
        opens = np.where((grid == _WORD_START).any(1), (grid == _WORD_START).argmax(1), CHUNK)  # length of each chunk's head
        totals = np.zeros(chunks, np.int64)
        self._cross_words(grid, np.flatnonzero(opens == CHUNK), states, totals)
        now = np.flatnonzero((opens > 0) & (opens < CHUNK))
        current = states[now - 1]
        for k in range(CHUNK):
            going = opens[now] > k
            now, current = now[going], current[going]
            if not len(now):
                break
            current, changes[k, now] = self.step(current, columns[k, now])
        sums = np.concatenate([[0], np.cumsum(changes.T.reshape(-1)[:len(codes)], dtype=np.int64)])
        return np.diff(sums[bounds] + np.concatenate([[0], np.cumsum(totals)])[-(-bounds // CHUNK)])


@lru_cache(maxsize=1)
def transducer(model_file: str) -> Transducer:
    return Transducer(model_file)


def token_counts(docs: DataFrame, model: str = "piece_bpe_32k.model", folder: str | None = None, limit: int = LONGEST) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``n_tokens`` and whether it has over ``limit`` tokens.

    ``folder`` holds the vocabulary file on every executor; it defaults to TOKENIZER_DIR.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = transducer(os.path.join(folder or os.environ["TOKENIZER_DIR"], model))
        for batch in batches:
            for start, end in slices(batch.column("text"), 8 << 20):
                texts = pc.fill_null(batch.column("text")[start:end], "")
                counts = counter.count(texts)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[start:end], pc.binary_length(texts).cast(pa.int64()),
                                                  pa.array(counts), pa.array(counts > limit)],
                                                 ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col("doc_id").cast("long"), "text") \
        .mapInArrow(run, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Size in tokens of every document."""
    return token_counts(documents(spark, folder))
