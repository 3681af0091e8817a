"""Licence notices in texts: a trained classifier names the licence, templates confirm it.

A passage that may be a notice holds most of the words of a template below, in
their order.  It may stand anywhere in a text and run over line feeds.  A
softmax classifier over its word n-grams names its licence family, or tells that
it is a notice of another licence or none at all.  It is trained on the
templates, varied by cutting, joining and misspelling them and by putting other
names into them, and on paragraphs of the corpus.  Its probabilities are
calibrated on variants that training has not seen.

The family stands if the template most like the passage is of that family and
the passage has the family's name where the template has it.  A notice that is
not confirmed, or less sure than the calibrated bar, is reported as ``unknown``.

A notice has one of its template's rarer words, so only the words around these
are compared, and texts without any of them are passed over.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Notices by which works name their licence, by licence family.
TEMPLATES = {
    "apache": (
        "licensed under the apache license version 2.0",
        "spdx license identifier apache 2.0",
        "you may not use this file except in compliance with the license",
    ),
    "bsd": (
        "licensed under the bsd license",
        "spdx license identifier bsd 3 clause",
        "redistribution and use in source and binary forms with or without modification are permitted",
    ),
    "cc": (
        "licensed under cc by 4.0",
        "licensed under cc by nc 4.0",
        "this work is licensed under a creative commons attribution 4.0 international license",
    ),
    "agpl": (
        "licensed under the gnu affero general public license version 3",
        "spdx license identifier agpl 3.0 or later",
        "you can redistribute it and or modify it under the terms of the gnu affero general public license",
    ),
    "gpl": (
        "licensed under the gnu general public license version 3",
        "this work is licensed under the gnu general public license version 3",
        "spdx license identifier gpl 3.0 or later",
        "you can redistribute it and or modify it under the terms of the gnu general public license",
    ),
    "lgpl": (
        "licensed under the gnu lesser general public license version 3",
        "spdx license identifier lgpl 2.1 or later",
        "you can redistribute it and or modify it under the terms of the gnu lesser general public license",
    ),
    "mit": (
        "released under the mit license",
        "licensed under the mit license",
        "spdx license identifier mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    "mpl": (
        "licensed under the mozilla public license version 2.0",
        "this source code form is subject to the terms of the mozilla public license",
        "spdx license identifier mpl 2.0",
    ),
}
# Notices of licences that belong to none of these families.
UNLISTED = (
    "distributed under the boost software license version 1.0",
    "permission is hereby granted free of charge to any person or organization obtaining a copy of the software",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "permission is granted to anyone to use this software for any purpose including commercial applications",
    "this program and the accompanying materials are made available under the terms of the eclipse public license",
    "the contents of this file are subject to the terms of the common development and distribution license",
)
# Names put into the templates in place of a family's, to train on notices of other licences.
OTHER_NAMES = ("isc", "boost", "zlib", "eclipse public", "artistic", "microsoft public", "python", "open font", "european union public")
# Sentences on licences that grant nothing.
OTHER = (
    "a licence to drive is issued by the office on the second floor",
    "the version of the report that was released under pressure",
    "the public may use the general reading room under supervision",
    "no permission is needed to copy this recipe",
    "the fishing license costs more this year",
    "all rights reserved",
)
# What names a family, in words joined by blanks.
NAMES = {
    "agpl": re.compile(r"\b(affero|agpl\w*)\b"),
    "apache": re.compile(r"\bapache\b"),
    "bsd": re.compile(r"\bbsd\b"),
    "cc": re.compile(r"\b(cc|cc0|creative commons)\b"),
    "gpl": re.compile(r"\b(gpl(v\d)?|gnu( general)? public)\b"),
    "lgpl": re.compile(r"\b(lgpl\w*|gnu (lesser|library))\b"),
    "mit": re.compile(r"\bmit\b"),
    "mpl": re.compile(r"\b(mozilla|mpl)\b"),
}
LEAD = ["licensed", "under"]
UNKNOWN = "unknown"  # a notice of another licence
NONE = "none"  # no notice
# Several licences ask for "compliance with the license"; that belongs to the licence named up to NEAR words before.
SHARED = "compliance"
NEAR = 30
WORD = re.compile(r"\w+(?:\.\d+)*")
REST = re.compile(r"[^\w\s]*")
COVERED = 0.7  # share of a template's words that a notice must hold
COMMON = frozenset("a and any by can except for form free in is it may not of or person terms the this to under use used with without work you".split())


def words(text: str) -> list[str]:
    return WORD.findall(text.lower().replace("licence", "license"))


def _lower(text: str) -> str:
    """``text`` in lower case with every character at its place, and one spelling of license."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c if len(c.lower()) > 1 else c.lower() for c in text)
    return low.replace("licence", "license")


def named(tokens: list[str] | tuple[str, ...]) -> set[str]:
    """Families that the words name."""
    text = " ".join(tokens)
    return {family for family, name in NAMES.items() if name.search(text)}


def ngrams(tokens: list[str]) -> set[str]:
    """Single words, pairs and triples."""
    return {" ".join(tokens[i : i + n]) for n in (1, 2, 3) for i in range(len(tokens) - n + 1)}


@dataclass
class LicenseClassifier:
    families: tuple[str, ...]  # the last two are UNKNOWN and NONE
    weights: dict[str, np.ndarray]
    bias: np.ndarray
    temperature: float = 1.0
    confidence: float = 0.5

    def __post_init__(self):
        # A notice holds over 70 % of a template, so it holds one of any 4 words out of 10.
        self.anchors: dict[str, list[tuple[str, tuple[str, ...]]]] = {}
        for family, template in ((f, tuple(words(t))) for f, ts in {**TEMPLATES, UNKNOWN: UNLISTED}.items() for t in ts):
            distinct = sorted(set(template), key=lambda w: (w in COMMON, -len(w), w))
            room = len(template) - int(COVERED * len(template)) + 1
            while room > 0 and distinct:
                word = distinct.pop(0)
                self.anchors.setdefault(word, []).append((family, template))
                room -= template.count(word)

    def probabilities(self, tokens: list[str]) -> np.ndarray:
        z = self.bias + sum((self.weights[g] for g in ngrams(tokens) if g in self.weights), np.zeros(len(self.families)))
        e = np.exp((z - z.max()) / self.temperature)
        return e / e.sum()

    def matches(self, template: tuple[str, ...], tokens: list[str], firsts: set[int]) -> dict[tuple[int, int], float]:
        """Stretches of ``tokens`` that hold enough of the template, and how alike the two are.

        They are looked for from each of ``firsts`` on, within little more than the template's length.
        """
        known, found = set(template), {}
        for first in firsts:
            window = tokens[first : first + len(template) + 3]
            if window[0] not in known or sum(w in known for w in window) < COVERED * len(template):
                continue
            blocks = SequenceMatcher(None, template, window, autojunk=False).get_matching_blocks()[:-1]
            common = sum(b.size for b in blocks)
            if common >= COVERED * len(template):
                start, end = blocks[0].b, blocks[-1].b + blocks[-1].size
                found[first + start, first + end] = 2 * common / (len(template) + end - start)
        return found

    def notices(self, tokens: list[str]) -> list[tuple[str, float, int, int]]:
        """Family, probability, first word and end of every notice; those of one family do not overlap.

        "Licensed under" holds for all licences of a list, so it is read again before each "or" and "and".
        """
        found = self.stretches(tokens)
        ends = [b for *_, a, b in found if "under" in tokens[a:b]]
        while ends:
            end = ends.pop()
            joint = next((i for i in range(end, min(end + 4, len(tokens))) if tokens[i] in ("or", "and")), None)
            if joint is None:
                continue
            rest = LEAD + tokens[joint + 1 : joint + 13]
            for family, p, a, b in self.stretches(rest):
                if a < len(LEAD) < b and family in named(rest[len(LEAD) : b]):
                    notice = (family, p, joint + 1, joint + 1 + b - len(LEAD))
                    if notice not in found:
                        found.append(notice)
                        ends.append(notice[3])
        merged: list[tuple[str, float, int, int]] = []
        for family, p, a, b in sorted(found, key=lambda x: (x[0], x[2], x[3])):
            if merged and merged[-1][0] == family and a < merged[-1][3]:
                _, q, a, end = merged.pop()
                p, b = max(p, q), max(b, end)
            merged.append((family, p, a, b))
        merged.sort(key=lambda x: x[2:])
        for i in range(1, len(merged)):
            (before, *_, end), (_, p, a, b) = merged[i - 1 : i + 1]
            if a - end <= NEAR and SHARED in tokens[a:b] and not named(tokens[a:b]):
                merged[i] = (before, p, a, b)
        return merged

    def stretches(self, tokens: list[str]) -> list[tuple[str, float, int, int]]:
        """Family, probability, first word and end of every stretch that is a notice by itself."""
        firsts: dict[tuple[str, tuple[str, ...]], set[int]] = {}
        for i, word in enumerate(tokens):
            for key in self.anchors.get(word, ()):
                firsts.setdefault(key, set()).update(range(max(0, i - len(key[1]) - 2), i + 1))
        likest: dict[tuple[int, int], tuple[float, str, bool]] = {}
        for (family, template), places in firsts.items():
            for span, alike in self.matches(template, tokens, places).items():
                likest[span] = max(likest.get(span, (0.0, "", False)), (alike, family, bool(named(template))))
        found: list[tuple[str, float, int, int]] = []
        taken: list[tuple[int, int]] = []
        for a, b in sorted(likest, key=lambda x: (-likest[x][0], x[0] - x[1], x)):
            if all(b <= c or a >= d for c, d in taken):
                taken.append((a, b))
                _, template_family, has_name = likest[a, b]
                p = self.probabilities(tokens[a:b])
                family = self.families[int(p.argmax())]
                if family == NONE:
                    continue
                confirmed = family == template_family and (not has_name or family in named(tokens[a:b]))
                if family != UNKNOWN and confirmed and p.max() >= self.confidence:
                    found.append((family, float(p.max()), a, b))
                else:
                    found.append((UNKNOWN, float(1 - p[-1]), a, b))
        return found

    def scan(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """Notices of ``text``: family, probability, and offsets of the notice with its punctuation."""
        lowered = _lower(text or "")
        tokens = WORD.findall(lowered)
        if self.anchors.keys().isdisjoint(tokens) or not (found := self.notices(tokens)):
            return []
        spans = [m.span() for m in WORD.finditer(lowered)]
        return [(f, p, spans[a][0], REST.match(lowered, spans[b - 1][1]).end()) for f, p, a, b in found]


def _variants(template: str, rng: random.Random, around: list[list[str]]) -> list[str]:
    """A made-up variant of a notice: words lost or misspelt, other text before and after."""
    tokens = [w for w in words(template) if rng.random() > 0.06]
    if tokens and rng.random() < 0.2:
        i = rng.randrange(len(tokens))
        tokens[i] = tokens[i][::-1]
    version = [str(rng.randint(1, 4)) + rng.choice(("", ".0", ".1"))]
    tokens = [version[0] if re.fullmatch(r"[\d.]+", w) and rng.random() < 0.3 else w for w in tokens]
    if around and rng.random() < 0.5:
        other = rng.choice(around)
        cut = rng.randint(0, min(8, len(other)))
        tokens = other[:cut] + tokens + other[cut : cut + rng.randint(0, 8)]
    return tokens[:24]


def _renamed(template: str) -> str:
    """The template with a place for another licence's name."""
    return re.sub(r"\b(apache|bsd|mit|(gnu |mozilla )?((affero|lesser) )?(general )?public|creative commons attribution 4.0 international)(?= license)", "{}", template)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def sample_paragraphs(docs: DataFrame, n: int) -> list[str]:
    """At most ``n`` lines out of all lines of all texts, of long ones 400 characters from any place.

    Hashes of id, line number and line choose them, so the same table gives the same sample.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line")).where("length(line) > 20")
    drawn = lines.withColumn("draw", F.xxhash64("doc_id", "at", "line"))
    start = F.pmod(F.xxhash64("draw"), F.greatest(F.length("line") - 400, F.lit(0)) + 1).cast("int") + 1
    # Thinned to between n and 2 n lines before they are sorted, so few reach the driver from any table.
    one_of = max(1, lines.count() // n)
    drawn = drawn.where(F.pmod("draw", F.lit(one_of)) == 0).select("draw", F.substring("line", start, F.lit(400)).alias("line"))
    return [r["line"] for r in drawn.orderBy("draw", "line").limit(n).collect()]


def fit(docs: DataFrame, max_paragraphs: int = 2_000, per_template: int = 40, seed: int = 7) -> LicenseClassifier:
    """Train on the templates and on at most ``max_paragraphs`` paragraphs of ``docs(doc_id, text)``.

    Corpus paragraphs serve as examples of other text; those with a template
    word in them are left out, as they may be notices.  The variants and
    their order depend on ``seed`` only.
    """
    families = (*TEMPLATES, UNKNOWN, NONE)
    rare = LicenseClassifier(families, {}, np.zeros(len(families))).anchors
    plain = [words(line) for line in sample_paragraphs(docs, max_paragraphs)]
    plain = [t[:24] for t in plain if rare.keys().isdisjoint(t)]
    rng = random.Random(seed)
    examples = [
        (_variants(t, rng, plain), k)
        for k, family in enumerate(TEMPLATES)
        for t in TEMPLATES[family]
        for _ in range(per_template)
    ]
    unknown, none = len(families) - 2, len(families) - 1
    renamed = {_renamed(t) for ts in TEMPLATES.values() for t in ts} | {"spdx license identifier {}"}
    others = [t.format(name) for t in sorted(renamed) if "{}" in t for name in OTHER_NAMES]
    examples += [(_variants(t, rng, plain), unknown) for t in others for _ in range(max(1, per_template // len(OTHER_NAMES)))]
    examples += [(_variants(t, rng, plain), unknown) for t in UNLISTED for _ in range(per_template)]
    examples += [(t, none) for t in plain]
    examples += [(_variants(t, rng, plain), none) for t in OTHER for _ in range(per_template)]
    rng.shuffle(examples)
    n_train = len(examples) * 4 // 5
    known = [*(t for ts in TEMPLATES.values() for t in ts), *UNLISTED, *others, *OTHER]
    grams = sorted({g for t in known for g in ngrams(words(t))})
    column = {g: i for i, g in enumerate(grams)}
    x = np.zeros((len(examples), len(grams) + 1), np.float32)
    x[:, -1] = 1
    for row, (tokens, _) in enumerate(examples):
        x[row, [column[g] for g in ngrams(tokens) if g in column]] = 1
    y = np.eye(len(families), dtype=np.float32)[[k for _, k in examples]]
    w = np.zeros((x.shape[1], len(families)), np.float32)
    for _ in range(200):
        w -= 0.5 * (x[:n_train].T @ (_softmax(x[:n_train] @ w) - y[:n_train]) / n_train + 1e-4 * w)
    held, truth = x[n_train:] @ w, y[n_train:]
    loss = lambda t: -np.log((_softmax(held / t) * truth).sum(axis=1) + 1e-9).mean()
    temperature = float(min(np.geomspace(0.2, 5, 40), key=loss))
    p = _softmax(held / temperature)
    wrong = p[:, :unknown].max(axis=1)[truth[:, unknown:].any(axis=1)]
    # Unseen text of no listed family passes the bar in one case of a hundred at most.
    confidence = float(np.clip(np.quantile(wrong, 0.99) if len(wrong) else 0.5, 0.5, 0.9))
    return LicenseClassifier(families, {g: w[i] for g, i in column.items()}, w[-1], temperature, confidence)


def scan_documents(docs: DataFrame, model: LicenseClassifier) -> DataFrame:
    """Licence notices of every whole text.

    ``docs`` needs ``doc_id, text``; other columns are ignored.  Returns one
    row per input row: ``doc_id``, ``families`` (names of the families found,
    joined by commas, ``unknown`` for other licences; empty if none), ``n_notices``, ``confidence`` (of the
    surest notice, else NULL) and ``spans`` (``family:start:end`` of the
    notices, joined by commas, in code points).  NULL and empty texts have
    no notice.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.scan(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([",".join(sorted({f for f, *_ in x})) for x in found], pa.string()),
                    pa.array([len(x) for x in found], pa.int64()),
                    pa.array([max((p for _, p, *_ in x), default=None) for x in found], pa.float64()),
                    pa.array([",".join(f"{f}:{a}:{b}" for f, _, a, b in x) for x in found], pa.string()),
                ],
                ["doc_id", "families", "n_notices", "confidence", "spans"],
            )

    schema = "doc_id long, families string, n_notices long, confidence double, spans string"
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, schema)
