"""Token ids of texts under a merge-type SentencePiece model, and the way back.

A text is normalised by the model, then its adjacent symbols are merged: an
agenda ordered by piece score, then by position, always yields the next pair to
join. No piece of a usual vocabulary continues past a word's end, so texts are
merged word by word and each word's ids are remembered. The short new words of
an Arrow batch are merged side by side, one pair of each word's agenda a step;
a long one has a heap of its own. Every new word is compared with the
sentencepiece library, in one call for a batch; a difference ends the job, since
ids that disagree with the model are worthless.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"
#: Words remembered per Python worker, and the longest one that is merged beside others and remembered.
CACHED_WORDS = 200_000
SHORT_WORD = 48
TEXTS_AT_ONCE = 256

_NEVER = np.int64(1) << 62
_POSITION = (1 << 31) - 1


class MergeEncoder:
    """Encodes text with the pieces, scores and normaliser of a merge-type model.

    A symbol is a piece id or, for a character without a piece, the vocabulary's
    size plus its code point.
    """

    def __init__(self, model: bytes, begin: bool = True, end: bool = True):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = lib.get_piece_size()
        pieces = lib.id_to_piece(list(range(self.size)))
        ids = {p: i for i, p in enumerate(pieces)}
        self.bytes = [ids.get(f"<0x{b:02X}>", lib.unk_id()) for b in range(256)]
        self.fallback = lib.is_byte(self.bytes[0])
        self.ids = {p: i for p, i in ids.items() if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i))}
        crosses = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids)
        self.words = re.compile("(?s).+" if crosses else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")

        scores = -np.array([lib.get_score(i) for i in range(self.size)])
        self.rank = np.unique(scores, return_inverse=True)[1].astype(np.int64)
        pairs = {}
        for piece, i in self.ids.items():
            for cut in range(1, len(piece)):
                left, right = self.symbol(piece[:cut]), self.symbol(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = i
        self.pairs = pairs
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ids = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        self.known: dict[str, bytes] = {}
        self.begin = np.array([lib.bos_id()] if begin else [], "<u4").tobytes()
        self.end = np.array([lib.eos_id()] if end else [], "<u4").tobytes()

    def symbol(self, text: str) -> int | None:
        return self.ids.get(text, self.size + ord(text) if len(text) == 1 else None)

    def joined(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and id of the piece that each pair makes; the rank is past all others if there is none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        ids = self.pair_ids[at]
        return np.where(self.pair_keys[at] == keys, self.rank[ids] << 31, _NEVER), ids

    def merge_long(self, word: str) -> list[int]:
        """The word's symbols after all merges, from one heap."""
        symbols = [self.symbol(c) for c in word]
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda: list[tuple[int, int, int, int, int, int]] = []

        def propose(a: int, b: int) -> None:
            if a >= 0 and b < n and (i := self.pairs.get(symbols[a] << 32 | symbols[b])) is not None:
                heapq.heappush(agenda, (int(self.rank[i]), a, b, symbols[a], symbols[b], i))

        for i in range(n - 1):
            propose(i, i + 1)
        while agenda:
            _, a, b, left, right, i = heapq.heappop(agenda)
            if symbols[a] != left or symbols[b] != right or after[a] != b:
                continue  # one of the two has been merged since
            symbols[a], symbols[b] = i, -1
            after[a] = after[b]
            if after[a] < n:
                before[after[a]] = a
            propose(before[a], a)
            propose(a, after[a])
        return [s for s in symbols if s >= 0]

    def merge_short(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all words after all merges, with the index of each symbol's word."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        distinct, where = np.unique(points, return_inverse=True)
        symbols = np.array([self.symbol(chr(c)) for c in distinct.tolist()], np.int64)[where]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        ranks, ids = np.full(len(symbols), _NEVER), np.zeros(len(symbols), np.int64)
        ranks[:-1], ids[:-1] = self.joined(symbols[:-1], symbols[1:])
        ranks[:-1][owner[1:] != owner[:-1]] = _NEVER
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            best = np.minimum.reduceat(ranks | np.arange(len(symbols)), starts)
            open_ = best < _NEVER
            at = best[open_] & _POSITION
            keep = np.repeat(open_, np.diff(np.append(starts, len(symbols))))
            if not open_.all():
                done.append((owner[~keep], symbols[~keep]))
            symbols[at] = ids[at]
            keep[at + 1] = False
            moved = (np.cumsum(keep) - 1)[at]
            symbols, owner, ranks, ids = symbols[keep], owner[keep], ranks[keep], ids[keep]
            for left in (moved, moved[moved > 0] - 1):
                left = left[left + 1 < len(symbols)]
                fresh, ids[left] = self.joined(symbols[left], symbols[left + 1])
                ranks[left] = np.where(owner[left] == owner[left + 1], fresh, _NEVER)
            if len(moved):
                ranks[-1] = _NEVER
        owner = np.concatenate([o for o, _ in done])
        order = np.argsort(owner, kind="stable")
        return np.concatenate([s for _, s in done])[order], owner[order]

    def token_ids(self, symbols: list[int]) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; characters without a piece become bytes or unknown."""
        out: list[int] = []
        for s in symbols:
            if s < self.size:
                out.append(s)
            elif self.fallback:
                out += [self.bytes[b] for b in chr(s - self.size).encode()]
            elif out[-1:] != [self.library.unk_id()]:  # neighbouring unknown symbols are one token
                out.append(self.library.unk_id())
        return np.array(out, "<u4").tobytes()

    def learn(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words that are not remembered yet, compared with the library's."""
        short = [w for w in words if len(w) <= SHORT_WORD]
        new = {w: self.token_ids(self.merge_long(w)) for w in words if len(w) > SHORT_WORD}
        if short:
            symbols, owner = self.merge_short(short)
            ends = np.searchsorted(owner, np.arange(len(short) + 1)).tolist()
            packed = symbols.astype("<u4").tobytes()
            new |= {w: packed[4 * a : 4 * b] for w, a, b in zip(short, ends, ends[1:], strict=False)}
            for i in np.unique(owner[symbols >= self.size]).tolist():
                new[short[i]] = self.token_ids(symbols[ends[i] : ends[i + 1]].tolist())
        plain = [w for w in new if w[0] == SPACE]  # only these can stand at a text's start
        texts = [w[1:].replace(SPACE, " ") for w in plain]
        for word, text, ids in zip(plain, texts, self.library.encode(texts, num_threads=1) if texts else [], strict=True):
            if new[word] != np.array(ids, "<u4").tobytes() and self.library.normalize(text) == word:
                raise ValueError(f"merged ids of {text!r} differ from the library's {ids}")
        return new

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text, begin and end included; None counts as an empty text."""
        split = [self.words.findall(self.library.normalize(t)) if t else [] for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = self.learn(list(set().union(*split).difference(self.known)))
        self.known |= {w: ids for w, ids in new.items() if len(w) <= SHORT_WORD}
        long = {w: ids for w, ids in new.items() if len(w) > SHORT_WORD}
        ids = self.known.__getitem__ if not long else lambda w: long.get(w) or self.known[w]
        return [b"".join([self.begin, *map(ids, words), self.end]) for words in split]

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())


@lru_cache(maxsize=1)
def encoder_for(model: bytes, begin: bool, end: bool) -> MergeEncoder:
    """One encoder per Python worker, so that its words outlive a task."""
    return MergeEncoder(model, begin, end)


def encode_and_decode(rows: DataFrame, text: str, model: bytes, keep: list[str], begin: bool = True, end: bool = True) -> DataFrame:
    """The columns `keep` and a last column `coded`, a struct of a text's `ids` and the `decoded` text.

    `ids` holds little-endian unsigned 32-bit integers, ready to be appended to
    a token file; `decoded` is what the ids stand for. Null and empty texts have
    only the begin and end ids and decode to an empty text. Equal texts have equal
    ids, whatever batch they are in. Results leave the worker some texts at a time.
    """
    coded = T.StructType([T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())])
    schema = T.StructType([*rows.select(*keep).schema.fields, T.StructField("coded", coded)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(model, begin, end)
        for batch in batches:
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                ids = encoder.encode_batch(part.column(0).to_pylist())
                both = [pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string())]
                columns = [*part.columns[1:], pa.StructArray.from_arrays(both, names=["ids", "decoded"])]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)
            pa.default_memory_pool().release_unused()

    return rows.select(F.col(text).alias("_"), *keep).mapInArrow(run, schema)
