"""Language of a text by error-correcting output codes.

Each language has a codeword of bits. One binary classifier a bit, logistic
regression over hashed byte n-grams, learns which side of it a text is on. The
language whose codeword loses least against all classifiers is chosen; a close
runner-up marks the text as ambiguous.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.llm.words import chunks, utf8_parts

BUCKETS = 4096
CHUNK_BYTES = 1 << 18  # each byte takes some 80 bytes while its n-grams are hashed
UNKNOWN = "und"
#: Up to so many languages have every possible split as a bit; more have this many random bits.
EXHAUSTIVE_LANGUAGES = 6
RANDOM_BITS = 63

_LETTERS = np.full(256, 32, np.int64)  # all but letters and non-ASCII bytes count as a space
for _b in [*range(ord("a"), ord("z") + 1), *range(128, 256)]:
    _LETTERS[_b] = _b
_ASCII_LETTER = re.compile("[A-Za-z]")


class LanguageModel(NamedTuple):
    languages: list[str]
    codes: np.ndarray  # languages x bits, -1 or 1
    weights: np.ndarray  # n-gram buckets and a bias x bits


def ngram_features(texts: pa.Array) -> np.ndarray:
    """Per text, the square roots of the shares of its hashed 1- to 3-byte sequences."""
    data, bounds = utf8_parts(pc.utf8_lower(texts))
    out = np.zeros((len(texts), BUCKETS), np.float32)
    for first, last in chunks(bounds, CHUNK_BYTES):
        codes = _LETTERS[data[bounds[first] : bounds[last]]]
        codes = np.concatenate([codes, [32, 32]])
        grams = [codes[:-2], codes[:-2] << 8 | codes[1:-1], codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]]
        hashed = [((g + n + 1) * 0x9E3779B1 >> 15) % BUCKETS for n, g in enumerate(grams)]
        for i in range(first, last):
            a, b = bounds[i] - bounds[first], bounds[i + 1] - bounds[first]
            for n, h in enumerate(hashed):
                if b - n > a:
                    out[i] += np.bincount(h[a : b - n], minlength=BUCKETS)
    return np.sqrt(out / np.maximum(out.sum(1, keepdims=True), 1))


def codewords(n: int) -> np.ndarray:
    """One row of -1 and 1 for each of n languages. A random column may be constant, which favours none."""
    if n <= EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, max(2, 1 << (n - 1)))
        bits = splits[None, :] >> np.arange(n)[:, None] & 1
    else:
        bits = np.random.default_rng(7).integers(0, 2, (n, RANDOM_BITS))
    return bits * 2.0 - 1


def fit(languages: list[str], features: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> LanguageModel:
    """Fit all bits' logistic regressions together by accelerated gradient descent."""
    names = sorted(set(languages))
    codes = codewords(len(names))
    x = np.hstack([features * 4, np.ones((len(features), 1), np.float32)])
    labels = np.array([names.index(v) for v in languages])
    y = codes[labels].astype(np.float32)
    share = (1 / np.bincount(labels))[labels, None].astype(np.float32) / len(names)
    weights = np.zeros((x.shape[1], codes.shape[1]), np.float32)
    ahead = weights
    for k in range(steps):
        slope = -y * share / (1 + np.exp(np.clip(y * (x @ ahead), -30, 30)))
        after = ahead - 0.2 * (x.T @ slope + penalty * ahead)
        ahead = after + k / (k + 3) * (after - weights)
        weights = after
    return LanguageModel(names, codes, weights)


def train(labelled: DataFrame, text: str, lang: str, key: str, per_language: int = 400) -> LanguageModel:
    """Learn from a bounded sample: the whole texts of about `per_language` rows of each language.

    Rows are chosen by a hash of `key`, or all if a language has no more; those
    without text or language are left out. If nothing is left, the model has no languages.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    chosen = F.lit(False)
    for name, n in known.groupBy(lang).count().collect():
        last = min((1 << 63) - 1, (per_language << 64) // n - (1 << 63))  # hashes are spread over 64 signed bits
        chosen |= (F.col(lang) == name) & (F.xxhash64(key) <= last)

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([f.tobytes() for f in ngram_features(texts).astype(np.float16)], pa.binary())

    rows = known.where(chosen).select(F.col(lang).alias("lang"), packed(F.col(text)).alias("features")).collect()
    if not rows:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((BUCKETS + 1, 0), np.float32))
    return fit([r["lang"] for r in rows], np.stack([np.frombuffer(r["features"], np.float16) for r in rows]).astype(np.float32))


def decode(model: LanguageModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the nearest language, its share of the weight of all, and its lead over the next."""
    loss = np.logaddexp(0, -margins[:, None, :] * model.codes[None]).sum(2)
    weight = np.exp(loss.min(1, keepdims=True) - loss)
    weight /= weight.sum(1, keepdims=True)
    best = np.sort(weight, 1)
    return weight.argmax(1), best[:, -1], best[:, -1] - (best[:, -2] if weight.shape[1] > 1 else 0)


def has_letter(text: str) -> bool:
    return bool(_ASCII_LETTER.search(text)) or any(map(str.isalpha, text))


def identify(model: LanguageModel, least_lead: float = 0.1) -> Callable[[Column], Column]:
    """A column function from texts to `struct<lang: string, score: double, ambiguous: boolean>`.

    Null, empty and letterless texts are `und` with score 0. A text is ambiguous
    if the chosen language leads the next by less than `least_lead`. Equal texts
    have equal results. A model without languages finds every text `und` with score 0.
    """
    if not model.languages:
        return lambda text: F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("ambiguous"))
    kind = [pa.field("lang", pa.string()), pa.field("score", pa.float64()), pa.field("ambiguous", pa.bool_())]

    @F.arrow_udf("struct<lang: string, score: double, ambiguous: boolean>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            pa.default_memory_pool().release_unused()
            langs, scores, close = [], [], []
            for first in range(0, len(texts), 512):
                some = texts.slice(first, 512)
                x = ngram_features(some) * 4
                best, score, lead = decode(model, x @ model.weights[:-1] + model.weights[-1])
                known = [t is not None and has_letter(t) for t in some.to_pylist()]
                langs += [model.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
                scores += [float(s) if k else 0.0 for s, k in zip(score, known, strict=True)]
                close += [bool(v < least_lead) and k for v, k in zip(lead, known, strict=True)]
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(close, pa.bool_())], fields=kind)

    return run
