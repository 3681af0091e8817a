"""Personal data in texts: fixed patterns plus spans found by weak supervision.

The base patterns (e-mail, IP address, card and phone number) always count.
They miss values that touch other digits, such as a card number right after a
phone number, so looser candidates are collected as well and judged by four
labelers that vote yes, no or nothing: a strict shape (regular expression), a
check of the value (ranges and check digits), a gazetteer of known prefixes
and mail endings, and the words around the value.

No labelled data is needed.  Spark counts the vote patterns of all candidates
in the corpus; expectation-maximisation on these counts estimates how
reliable each labeler is; and a logistic classifier is trained on the
resulting probabilities, with shape features beside the votes.  There is a
fixed number of patterns, so fitting takes the same effort for any corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
# The lookbehinds and possessive repeats only keep long runs of digits from being read again and again.
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
MAILBOX_END = re.compile(r"[A-Za-z0-9._%+-]+\Z")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOOSE = {
    "card": re.compile(r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])"),
    "phone": re.compile(r"(?:(?<![0-9])\+?[0-9]{1,3} ?)?\(?(?<![0-9])[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"),
}
STRICT = {
    "email": re.compile(r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"),
    "ip": re.compile(r"(?:(?:0|[1-9][0-9]{0,2})(?:\.(?!$)|$)){4}"),
    "card": re.compile(r"[0-9]{15,16}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}"),
    "phone": re.compile(r"\+[0-9]{1,3} ?\(?[0-9]{2,4}\)?[ .-].+|\([0-9]{3}\) [0-9]{3}-[0-9]{4}"),
}
# Card issuers' first digits, country codes of phone numbers, and endings of mail hosts.
KNOWN = {
    "card": ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65"),
    "phone": ("1", "30", "31", "32", "33", "34", "39", "41", "43", "44", "45", "46", "47", "48", "49", "61", "81", "86", "91"),
    "email": (".com", ".de", ".edu", ".es", ".fr", ".gov", ".net", ".org"),
    "ip": (),
}
FOR_IT = re.compile(r"(?i)\b(?:call|card|contact|e-?mail|fax|host|ip|mobile|pay|phone|tel|visa|write)\b|@")
AGAINST_IT = re.compile(r"(?i)\b(?:build|id|invoice|isbn|no|order|page|serial|sku|total|version)\b")
AROUND = 30  # characters before a value that the context labeler reads
N_VOTES = 4
CERTAIN = 0.9


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        d *= 1 + i % 2
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _valid(kind: str, value: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in value.split("."))
    digits = re.sub("[^0-9]", "", value)
    return 13 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the base patterns: leftmost, without overlaps within a kind."""
    found = []
    end = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > end and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end()))
            end = m.end()
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if m.end() - m.start() > 6 and _valid(kind, m.group())]
    return found


def candidates(text: str, base: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Looser matches outside the base spans of their kind."""
    more = []
    for kind, pattern in LOOSE.items():
        taken = [(a, b) for k, a, b in base if k == kind]
        more += [
            (kind, *m.span())
            for m in pattern.finditer(text)
            if not any(a < m.end() and m.start() < b for a, b in taken)
        ]
    return more


def votes(text: str, kind: str, start: int, end: int) -> tuple[int, ...]:
    """Votes (1 yes, -1 no, 0 nothing) of the four labelers, then the shape features."""
    value = text[start:end]
    digits = re.sub("[^0-9]", "", value)
    before = text[max(0, start - AROUND) : start]
    if kind == "ip":
        known = 0
    elif kind == "email":
        known = 1 if value.lower().endswith(KNOWN[kind]) else 0
    else:
        known = 1 if digits.startswith(KNOWN[kind]) else -1
    return (
        1 if STRICT[kind].fullmatch(value) else -1,
        1 if _valid(kind, value) else -1,
        known,
        -1 if AGAINST_IT.search(before) else 1 if FOR_IT.search(before) else 0,
        KINDS.index(kind),
        min(2, len(re.findall("[^0-9A-Za-z]+", value))),
    )


@dataclass(frozen=True)
class SpanClassifier:
    """Vote patterns, with shape features, that the trained classifier accepts."""

    accepted: frozenset[tuple[int, ...]]

    def spans(self, text: str | None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
        """Base spans and all spans of ``text``, each by kind and start."""
        text = text or ""
        order = lambda s: (KINDS.index(s[0]), s[1])
        base = base_spans(text)
        more = [s for s in candidates(text, base) if votes(text, *s) in self.accepted]
        return sorted(base, key=order), sorted(base + more, key=order)


def reliabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each pattern marks personal data, by expectation-maximisation.

    Labelers are taken to err independently.  ``patterns`` holds -1, 0 or 1
    per labeler.  The first guess is the majority vote.
    """
    p = 1 / (1 + np.exp(-2.0 * patterns.sum(axis=1)))
    for _ in range(rounds):
        odds = np.log((counts @ p + 1) / (counts @ (1 - p) + 1))
        odds = np.full(len(p), odds)
        for labeler in patterns.T:
            for vote in (-1, 0, 1):
                here = labeler == vote
                yes = (counts[here] @ p[here] + 1) / (counts @ p + 3)
                no = (counts[here] @ (1 - p[here]) + 1) / (counts @ (1 - p) + 3)
                odds[here] += np.log(yes / no)
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return p


def _one_hot(patterns: np.ndarray) -> np.ndarray:
    columns = [np.ones(len(patterns))]
    for i in range(patterns.shape[1]):
        columns += [(patterns[:, i] == v).astype(float) for v in (-1, 0, 1, 2, 3)]
    return np.stack(columns, axis=1)


def _train(patterns: np.ndarray, truth: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probabilities of a logistic classifier fitted to soft labels by Newton steps."""
    x, weight = _one_hot(patterns), np.sqrt(counts)
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (weight * p * (1 - p) + 1e-6)[:, None]).T @ x + 0.1 * np.eye(len(w))
        w = w + np.linalg.solve(hessian, x.T @ (weight * (truth - p)) - 0.1 * w)
    return 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))


def fit(docs: DataFrame) -> SpanClassifier:
    """Fit the classifier to the vote patterns of every candidate in ``docs(text)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text:
                    base = base_spans(text)
                    found.update(votes(text, *s) for s in base + candidates(text, base))
        patterns = pa.array([list(p) for p in found], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([patterns, pa.array(list(found.values()), pa.int64())], ["pattern", "n"])

    counted = docs.select("text").mapInArrow(count, "pattern array<int>, n long")
    rows = counted.groupBy("pattern").agg(F.sum("n").alias("n")).orderBy("pattern").collect()
    if not rows:
        return SpanClassifier(frozenset())
    patterns, counts = np.array([r["pattern"] for r in rows]), np.array([float(r["n"]) for r in rows])
    truth = reliabilities(patterns[:, :N_VOTES], counts)
    sure = _train(patterns, truth, counts) >= CERTAIN
    # A value that fails its check is no address or number, however it looks.
    return SpanClassifier(frozenset(tuple(map(int, p)) for p in patterns[sure & (patterns[:, 1] == 1)]))


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def find(docs: DataFrame, model: SpanClassifier) -> DataFrame:
    """Spans of personal data in every whole text.

    ``docs`` needs ``doc_id, text``; other columns are ignored.  Returns one
    row per input row: ``doc_id``, the number of base spans per kind
    (``n_email, n_ip, n_card, n_phone``), and ``base`` and ``spans``, lists of
    ``kind:start:end`` joined by commas, in code points.  NULL and empty texts
    have none.
    """
    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.spans(t) for t in batch.column(1).to_pylist()]
            counts = [pa.array([sum(s[0] == k for s in base) for base, _ in found], pa.int64()) for k in KINDS]
            texts = [pa.array([_joined(f[i]) for f in found], pa.string()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, *texts], names)

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base string, spans string"
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, schema)


def redact_text(text: str | None, model: SpanClassifier) -> str | None:
    """``text`` with every span replaced by its kind, as in ``<email>``; NULL stays NULL."""
    if not text:
        return text
    out, end = [], 0
    for kind, a, b in sorted(model.spans(text)[1], key=lambda s: (s[1], -s[2])):
        if b <= end:
            continue
        if a >= end:
            out += [text[end:a], f"<{kind}>"]
        end = b
    return "".join([*out, text[end:]])


def redact(docs: DataFrame, model: SpanClassifier) -> DataFrame:
    """``docs``, all rows and columns, with personal data in ``text`` replaced by its kind."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([redact_text(t, model) for t in batch.column(at).to_pylist()], batch.column(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return docs.mapInArrow(run, docs.schema)
