"""Personal data in texts: strict forms, and mentions that a skip-chain CRF finds.

Strict forms are e-mail and IP addresses, payment cards and phone numbers. The
text's other number groups and addresses are undecided mentions. A conditional
random field labels them: each mention has a potential by its shape,
neighbouring mentions share one, and so do mentions of the same value anywhere
in the document, so that a number written out fully once is recognised where it
is written carelessly. Loopy message passing settles the labels; strict forms
keep theirs, and numbers that fail every check are none. All potentials are learned by
counting decided mentions over the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.llm.spans import SPAN_TYPE, Span, free_of

KINDS = ("email", "ip", "card", "phone")
LABELS = (*KINDS, "none")

_DIGIT = re.compile("[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+")
_GROUP = re.compile("[0-9]+")
_ADDRESS = re.compile(r"(?<![^\s@<>\"'(),;])[^\s@<>\"'(),;]+@[^\s@<>\"'(),;]+")


def emails(text: str) -> Iterator[Span]:
    """Addresses from left to right; each @ is looked at once, however long the text around it."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            yield Span("email", start, found.end())
        free = found.end() if found else at + 1
        at = text.find("@", free)


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def is_card(digits: str) -> bool:
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def digits_of(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def strict_forms(text: str) -> list[Span]:
    """Personal data in a strict form, by kind, then by start; a failing match is dropped, not retried."""
    found = list(emails(text))
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(Span("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and is_card(digits_of(m[0])):
            found.append(Span("card", *m.span()))
    if "+" in text:
        found += [Span("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]
    return found


class Mention(NamedTuple):
    start: int
    end: int
    label: int | None  # an index of LABELS, or None if undecided
    shape: str
    value: str
    barred: tuple[int, ...] = ()  # labels that an undecided mention can't have


def mention(text: str, start: int, end: int, label: int | None = None, shape: str | None = None) -> Mention:
    """Shape and value of a mention. The shape leaves out the plus sign, which phone numbers often lack.

    A number too long for a phone is none if it is no card either, by length or
    check digit. Four dotted parts that are no IP address are none unless they have
    as many digits as a phone number. What else these checks rule out is barred.
    """
    own = text[start:end]
    if "@" in own:
        local, _, domain = own.rpartition("@")
        return Mention(start, end, label, "address." if "." in domain.strip(".") else "address", local.lower())
    digits = digits_of(own)
    marks = "".join(c for c in "(.- " if c in own)
    card, dotted, barred = is_card(digits), _IP.search(own), ()
    if shape is None:
        shape = f"{min(len(digits), 20)}{marks}"
        if card:
            shape = "card" if _CARD.fullmatch(own) else f"card{marks}"
        elif dotted:
            shape = ".".join(str(len(g)) for g in _GROUP.findall(own))
    if label is None:
        if card:
            barred = tuple(i for i, kind in enumerate(KINDS) if kind != "card")
        elif len(digits) >= 16 or dotted and len(digits) < 8:
            label = len(KINDS)
        elif dotted:
            barred = tuple(i for i, kind in enumerate(KINDS) if kind != "phone")
    return Mention(start, end, label, shape, digits[-7:], barred)


def card_from(text: str, groups: list[tuple[int, int]], first: int) -> int | None:
    """Index of the digit group that ends the shortest card beginning with group `first`."""
    for last in range(first, len(groups)):
        digits = digits_of(text[groups[first][0] : groups[last][1]])
        if is_card(digits):
            return last
        if len(digits) >= 19:
            break
    return None


def number_parts(text: str, start: int, end: int) -> Iterator[tuple[int, int, str | None]]:
    """A number cut into the cards in it and what is left around them: start, end and shape, if it is a special one.

    Dates, codes and other numbers often follow a card. A card consists of whole
    groups of digits. In a row of groups of one length its bounds are a guess, so
    that it has a shape of its own.
    """
    groups = [m.span() for m in _GROUP.finditer(text, start, end)]
    sizes = [b - a for a, b in groups]
    if sum(sizes) <= 16:
        yield start, end, None
        return
    i = rest = 0
    while i < len(groups):
        last = card_from(text, groups, i)
        if last is None:
            i += 1
            continue
        if sum(sizes[rest:i]) >= 7:
            yield groups[rest][0] if rest else start, groups[i - 1][1], None
        in_row = last > i and (i > rest and sizes[i - 1] == sizes[i] or sizes[last + 1 : last + 2] == [sizes[last]])
        yield groups[i][0], groups[last][1], "row" if in_row else None
        i = rest = last + 1
    if sum(sizes[rest:]) >= 7:
        yield groups[rest][0] if rest else start, end, None


def mentions(text: str, strict: list[Span]) -> list[Mention]:
    """Strict forms and undecided mentions of a text, by position."""
    found = [mention(text, s.start, s.end, LABELS.index(s.kind)) for s in strict]
    undecided = []
    if _DIGIT.search(text):
        undecided += [part for m in _NUMBER.finditer(text) for part in number_parts(text, *m.span())]
    if "@" in text:
        undecided += [(*m.span(), None) for m in _ADDRESS.finditer(text)]
    taken, i = sorted(strict, key=lambda s: s.start), 0
    for start, end, shape in sorted(undecided, key=lambda u: u[:2]):
        while i < len(taken) and taken[i].end <= start:
            i += 1
        if free_of(taken[max(0, i - 1) : i + 4], start, end):
            found.append(mention(text, start, end, shape=shape))
    return sorted(found, key=lambda m: m[:2])


def links(found: list[Mention]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Neighbouring mentions, and each mention with the last one before it of the same value."""
    last: dict[str, int] = {}
    same = []
    for i, m in enumerate(found):
        if m.value in last:
            same.append((last[m.value], i))
        last[m.value] = i
    return [(i, i + 1) for i in range(len(found) - 1)], same


class Potentials(NamedTuple):
    """Log potentials: of labels by shape, and of label pairs of neighbours and of equal values."""

    shapes: dict[str, np.ndarray]
    near: np.ndarray
    same: np.ndarray


def pair_potential(counts: np.ndarray) -> np.ndarray:
    """Log of how often two labels are linked, in relation to how often each is linked at all."""
    counts = counts + counts.T + 0.5
    return np.log(counts / np.sqrt(np.outer(counts.sum(1), counts.sum(0))))


def learn_potentials(documents: DataFrame, text: str) -> Potentials:
    """Count shapes, neighbours and equal values by label over all texts; only the counts are collected."""

    @F.arrow_udf("array<string>")
    def facts(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            own = value.as_py() or ""
            found = mentions(own, strict_forms(own))
            near, same = links(found)
            tally = Counter(f"shape\t{m.shape}\t{m.label}" for m in found if m.label is not None)
            for what, pairs in (("near", near), ("same", same)):
                labels = [(found[a].label, found[b].label) for a, b in pairs]
                tally.update(f"{what}\t{a}\t{b}" for a, b in labels if a is not None and b is not None)
            out.append([f"{k}\t{n}" for k, n in tally.items()])
        return pa.array(out, pa.list_(pa.string()))

    rows = (
        documents.select(F.explode(facts(F.col(text))).alias("fact"))
        .select(F.split("fact", "\t").alias("f"))
        .groupBy(F.col("f")[0].alias("what"), F.col("f")[1].alias("a"), F.col("f")[2].cast("int").alias("b"))
        .agg(F.sum(F.col("f")[3].cast("long")).alias("n"))
        .collect()
    )
    shapes: dict[str, np.ndarray] = {}
    pairs = {"near": np.zeros((len(LABELS),) * 2), "same": np.zeros((len(LABELS),) * 2)}
    for what, a, b, n in rows:
        if what == "shape":
            shapes.setdefault(a, np.array([0.1] * len(KINDS) + [1.0]))[b] += n  # a few examples prove nothing
        else:
            pairs[what][int(a), b] += n
    return Potentials({s: np.log(c / c.sum()) for s, c in shapes.items()}, *map(pair_potential, pairs.values()))


def label_probabilities(found: list[Mention], potentials: Potentials, rounds: int = 20) -> np.ndarray:
    """Marginal label probabilities of all mentions by loopy message passing."""
    n, k = len(found), len(LABELS)
    unknown = np.full(k, -np.log(k))
    own = np.array([potentials.shapes.get(m.shape, unknown) for m in found])
    for i, m in enumerate(found):
        if m.label is not None:
            own[i] = np.where(np.arange(k) == m.label, 0.0, -50.0)
        own[i, list(m.barred)] = -50.0
    near, same = links(found)
    edges = np.array(near + same, int).reshape(-1, 2)
    pair = np.array([potentials.near] * len(near) + [potentials.same] * len(same)).reshape(-1, k, k)
    sender, receiver = edges.T.ravel(), edges[:, ::-1].T.ravel()
    pair = np.concatenate([pair, pair.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(sender)), len(edges))
    sent = np.zeros((len(sender), k))
    for _ in range(rounds):
        belief = own.copy()
        np.add.at(belief, receiver, sent)
        fresh = np.logaddexp.reduce((belief[sender] - sent[back])[:, :, None] + pair, axis=1)
        fresh -= np.logaddexp.reduce(fresh, axis=1, keepdims=True)
        moved, sent = np.abs(fresh - sent).max(initial=0), (fresh + sent) / 2
        if moved < 1e-3:
            break
    belief = own.copy()
    np.add.at(belief, receiver, sent)
    return np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True)).reshape(n, k)


def find_personal_data(potentials: Potentials, least: float = 0.9) -> Callable[[Column], Column]:
    """A column function from texts to `struct<strict, added>` of spans.

    `strict` has the strict forms by kind, then by start; `added` the undecided
    mentions whose likeliest kind has at least `least` probability. Null and empty
    texts have none. Equal texts have equal results.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf(f"struct<strict: {SPAN_TYPE}, added: {SPAN_TYPE}>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            strict, added = [], []
            for value in texts:
                text = value.as_py() or ""
                known = strict_forms(text)
                strict.append([s._asdict() for s in known])
                added.append([])
                found = mentions(text, known)
                if any(m.label is None for m in found):
                    for m, p in zip(found, label_probabilities(found, potentials), strict=True):
                        best = int(p.argmax())
                        if m.label is None and best < len(KINDS) and p[best] >= least:
                            added[-1].append({"kind": LABELS[best], "start": m.start, "end": m.end})
            yield pa.StructArray.from_arrays([pa.array(strict, span), pa.array(added, span)], names=["strict", "added"])

    return run
