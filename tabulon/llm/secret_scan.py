"""Secrets in texts: known forms, and random strings that a tokenizer finds costly.

Words and names are cheap under a byte-pair vocabulary: a token covers several
characters. Random keys cover few characters a token. Strings that are random
but harmless, digests of usual lengths and UUIDs, are left out of that test.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulon.llm.spans import SPAN_TYPE, Span, free_of

KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Shorter strings are left out. In Python's own sources, a fifth of the names with digits of 12 to 19
#: characters are as costly as keys, but only 7% of those of 20 to 23.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Lengths of hexadecimal MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 digests.
DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)
DIGEST = re.compile(r"[0-9a-f]+|[0-9A-F]+")
IDENTIFIER = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9-]+")

#: What separators leave of a candidate; identifiers with hyphens stay whole.
PART = re.compile(r"(?<![A-Za-z0-9])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![A-Za-z0-9])|[A-Za-z0-9]+")
#: Letters as in words and names: one case, or capitals that begin words.
REGULAR_CASE = re.compile(r"[A-Z]+|[a-z]*+(?:[A-Z][a-z]{2,}+)*+")
#: Shorter parts are too short to tell words from random characters.
LEAST_PART = 4

#: Word pieces as byte-level vocabularies are trained on.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def known_forms(text: str) -> list[Span]:
    """Secrets recognised by form, by start, then by kind.

    A match that is too short is dropped, and the search goes on behind it.
    """
    found = [Span("hex", *m.span()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [Span("access", *m.span()) for m in ACCESS.finditer(text)]
    if "=" in text or ":" in text:
        found += [Span("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def is_harmless(value: str) -> bool:
    return bool(IDENTIFIER.fullmatch(value) or len(value) in DIGEST_LENGTHS and DIGEST.fullmatch(value))


def is_mixed(value: str) -> bool:
    """Whether a string has digits and letters, or letters whose case changes as it doesn't in words."""
    if re.search("[0-9]", value):
        return bool(re.search("[A-Za-z]", value))
    return not all(map(REGULAR_CASE.fullmatch, re.split("[+/_=-]+", value)))


def random_strings(text: str, vocabulary: tiktoken.Encoding, most: float, known: list[Span]) -> list[Span]:
    """Strings of mixed character classes with at most `most` characters a token.

    Cheap words before or behind a key can hide it, so where a candidate as a whole
    is no secret, its parts are judged too: neighbouring ones that are all costly
    are one string.
    """

    def is_costly(value: str) -> bool:
        return len(value) <= most * len(vocabulary.encode_ordinary(value))

    found = []
    for m in CANDIDATE.finditer(text):
        near = [s for s in known if s.start < m.end() and m.start() < s.end]
        if not near and is_mixed(m[0]) and not is_harmless(m[0]) and is_costly(m[0]):
            found.append(Span("random", *m.span()))
            continue
        stretches: list[list[int]] = [[]]
        for part in PART.finditer(text, *m.span()):
            if len(part[0]) >= LEAST_PART and free_of(near, *part.span()) and not is_harmless(part[0]) and is_costly(part[0]):
                stretches[-1] += part.span()
            else:
                stretches.append([])
        for ends in filter(None, stretches):
            value = text[ends[0] : ends[-1]]
            if CANDIDATE.fullmatch(value) and is_mixed(value) and not is_harmless(value):
                found.append(Span("random", ends[0], ends[-1]))
    return found


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Ranks of a .tiktoken file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


def encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("scan", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def secrets_in(text: str, vocabulary: tiktoken.Encoding, most: float) -> list[Span]:
    """All secrets of a text, by start, then by kind."""
    known = known_forms(text)
    return sorted(known + random_strings(text, vocabulary, most, known), key=lambda s: (s.start, KINDS.index(s.kind)))


def find_secrets(ranks: dict[bytes, int], most_chars_per_token: float = 2.0) -> Callable[[Column], Column]:
    """A column function from texts to their secrets, `array<struct<kind, start, end>>`.

    Spans are ordered by start, then by kind; those of known forms may overlap
    one another, `random` ones overlap none of them. Null and empty texts have
    an empty array. Each text is judged on its own, so repeated rows have equal
    results.
    """

    @F.arrow_udf(SPAN_TYPE)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = encoding(ranks)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for texts in batches:
            yield pa.array([[s._asdict() for s in secrets_in(t.as_py() or "", vocabulary, most_chars_per_token)] for t in texts], kind)

    return run


def redact(text: str, spans: list[Span], mark: str) -> str:
    """The text with each stretch of secrets, overlapping ones together, replaced by `mark`."""
    parts, done = [], 0
    for s in spans:  # by start
        if s.start >= done:
            parts += [text[done : s.start], mark]
        done = max(done, s.end)
    return "".join([*parts, text[done:]])


def redact_secrets(ranks: dict[bytes, int], mark: str = "[secret]", most_chars_per_token: float = 2.0) -> Callable[[Column], Column]:
    """A column function from texts to the same with a mark in place of each secret; null texts stay null."""

    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = encoding(ranks)
        for texts in batches:
            values = (t.as_py() for t in texts)
            yield pa.array([v and redact(v, secrets_in(v, vocabulary, most_chars_per_token), mark) for v in values], pa.string())

    return run
