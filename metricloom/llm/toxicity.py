"""Toxic spans and document scores from a linear-chain conditional random field.

Training needs only documents labelled toxic or not.  Words and word starts
that stand in many different sentences of toxic documents and in few others
are taken as cues.  Words with a cue are labelled toxic in sentences of toxic
documents only, and clean in all others, so the field also learns from
innocent uses.  It has two states (clean, toxic), one weight per cue and
transition weights, fitted by gradient ascent on the conditional likelihood.

Documents are scored by forward-backward over all their words.  A run of
words without cues is one power of a 2 x 2 matrix, so only words with cues
cost more than a lookup.  The expected number of different toxic words, a sum
of marginals, gives the document's score through a logistic curve fitted to
the document labels.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.llm.storage import stored

WORD = re.compile(r"\w+")
SENTENCE = re.compile(r"[^.!?\n]+")
STARTS = (4, 5)  # lengths of the word starts that can be cues
WINDOW = 48  # words in a training sequence
THRESHOLD = 0.3


def word_features(word: str) -> list[str]:
    """The lower-cased ``word`` and its starts (marked by ``*``) that can be cues."""
    return [word, *(word[:n] + "*" for n in STARTS if len(word) > n)]


@dataclass
class ToxicityModel:
    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -5.0
    transitions: tuple[tuple[float, float], tuple[float, float]] = ((0.0, 0.0), (0.0, 0.0))
    curve: tuple[float, float] = (1.0, 0.0)

    def __post_init__(self):
        self.whole = {w for w in self.weights if not w.endswith("*")}
        self.starts = [{w[:-1] for w in self.weights if w.endswith("*") and len(w) == n + 1} for n in STARTS]
        a = np.exp(np.array(self.transitions))
        neutral = a * np.array([1.0, math.exp(self.bias)])
        self.step = a
        self.neutral = neutral / np.abs(np.linalg.eigvals(neutral)).max()
        self.powers: dict[int, np.ndarray] = {}

    def _run(self, n: int) -> np.ndarray:
        """Transfer matrix of ``n`` words without cues."""
        found = self.powers.get(n)
        if found is None:
            found = self.powers[n] = np.linalg.matrix_power(self.neutral, n)
        return found

    def is_cue(self, word: str) -> bool:
        return word in self.whole or any(
            len(word) > n and word[:n] in known for n, known in zip(STARTS, self.starts)
        )

    def marginals(self, text: str) -> tuple[list[tuple[int, int]], list[float]]:
        """Offsets of all words with cues, and their probability of being toxic."""
        cues = {w for w in set(WORD.findall(text.lower())) if self.is_cue(w)}
        if not cues:
            return [], []
        places, scores, gaps, last, n = [], [], [], -1, 0
        for n, m in enumerate(WORD.finditer(text)):
            word = m.group().lower()
            if word in cues:
                places.append(m.span())
                scores.append(math.exp(min(30.0, self.bias + sum(self.weights.get(f, 0.0) for f in word_features(word)))))
                gaps.append(n - last - 1)
                last = n
        if not places:
            return [], []
        forward, v = [], np.array([1.0, 0.0])
        for gap, score in zip(gaps, scores):
            v = (v @ self._run(gap)) @ self.step * np.array([1.0, score])
            v = v / v.sum()
            forward.append(v)
        b = self._run(n - last) @ np.ones(2)
        out = []
        for k in range(len(places) - 1, -1, -1):
            p = forward[k] * b
            out.append(float(p[1] / p.sum()))
            b = self._run(gaps[k]) @ (self.step @ (np.array([1.0, scores[k]]) * b))
            b = b / b.sum()
        return places, out[::-1]

    @staticmethod
    def expected_words(text: str, places: list[tuple[int, int]], marginals: list[float]) -> float:
        """Expected number of different toxic words."""
        best: dict[str, float] = {}
        for (start, end), p in zip(places, marginals):
            word = text[start:end].lower()
            best[word] = max(p, best.get(word, 0.0))
        return sum(best.values())

    def score(self, expected: float) -> float:
        a, b = self.curve
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, a * math.log(expected + 0.01) + b))))

    def judge(self, text: str | None) -> tuple[float, str]:
        """Score of a text, and its toxic spans as ``start:end`` joined by commas."""
        text = text or ""
        places, marginals = self.marginals(text)
        spans: list[list[int]] = []
        for (start, end), p in zip(places, marginals):
            if p >= 0.5:
                if spans and text[spans[-1][1] : start].isspace():
                    spans[-1][1] = end
                else:
                    spans.append([start, end])
        return self.score(self.expected_words(text, places, marginals)), ",".join(f"{a}:{b}" for a, b in spans)


def _sample(labelled: DataFrame, max_rows: int) -> DataFrame:
    """At most about ``max_rows`` rows, half of them toxic, chosen by a hash of the id."""
    counts = dict(labelled.groupBy("toxic").count().collect())
    keep = F.lit(False)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    for label, n in counts.items():
        if n:
            keep = keep | ((F.col("toxic") == label) & (place < min(1.0, max_rows / 2 / n) * 1_000_000))
    return labelled.where(keep)


def _sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, labels = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        rows = [(s.lower().strip(), label) for t, label in zip(texts, labels) for s in SENTENCE.findall(t or "")]
        yield pa.RecordBatch.from_arrays(
            [pa.array([s for s, _ in rows], pa.string()), pa.array([x for _, x in rows], pa.int32())], ["sentence", "toxic"]
        )


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = (Counter(), Counter())
        for sentence, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts[label].update({f for w in set(WORD.findall(sentence)) for f in word_features(w)})
        names = list(counts[0] | counts[1])
        columns = [pa.array(names, pa.string())] + [pa.array([c[f] for f in names], pa.int64()) for c in counts]
        yield pa.RecordBatch.from_arrays(columns, ["feature", "clean", "toxic"])


def _cues(sentences: DataFrame, max_cues: int) -> dict[str, float]:
    """Features that toxic documents' sentences have far more often, by log-likelihood ratio."""
    totals = {r["toxic"]: r["count"] for r in sentences.groupBy("toxic").count().collect()}
    if not totals.get(1) or not totals.get(0):
        return {}
    share = totals[1] / (totals[0] + totals[1])
    counts = sentences.mapInArrow(_feature_counts, "feature string, clean long, toxic long")
    total = F.col("clean") + F.col("toxic")
    ratio = 2 * (
        F.col("toxic") * F.log(F.col("toxic") / (total * share))
        + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (total * (1 - share)))).otherwise(0.0)
    )
    top = (
        counts.groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where((F.col("toxic") >= 8) & (F.col("toxic") * (1 - share) >= 9 * F.col("clean") * share))
        .withColumn("gain", ratio)
        .where("gain >= 20")
        .orderBy(F.desc("gain"), "feature")
        .limit(max_cues)
    )
    return {r["feature"]: r["gain"] for r in top.collect()}


def _train_field(
    sequences: list[list[list[int]]], toxic: list[int], n_cues: int, rounds: int = 80
) -> tuple[np.ndarray, float, np.ndarray]:
    """Weights by gradient ascent; words with a cue are labelled toxic in the sequences that are ``toxic``."""
    n, width = len(sequences), max(map(len, sequences))
    cue_of = np.full((n, width, 1 + len(STARTS)), n_cues)
    mask = np.zeros((n, width))
    for i, words in enumerate(sequences):
        mask[i, : len(words)] = 1
        for t, cues in enumerate(words):
            cue_of[i, t, : len(cues)] = cues
    gold = (cue_of < n_cues).any(axis=2).astype(int) * mask.astype(int) * np.array(toxic)[:, None]
    params = np.concatenate([np.full(n_cues, 1.0), [0.0, -3.0], np.zeros(4)])  # cues, none, bias, transitions
    first, second = np.zeros_like(params), np.zeros_like(params)
    before = np.concatenate([np.zeros((n, 1), int), gold[:, :-1]], axis=1)
    gold_steps = np.zeros((2, 2))
    np.add.at(gold_steps, (before[mask > 0], gold[mask > 0]), 1)
    for round_ in range(1, rounds + 1):
        w = np.append(params[:n_cues], 0.0)
        emission = np.exp(np.clip(w[cue_of].sum(axis=2) + params[n_cues + 1], -30, 30))
        step = np.exp(params[-4:].reshape(2, 2))
        local = np.stack([np.ones_like(emission), emission], axis=2)
        forward = np.zeros((n, width + 1, 2))
        forward[:, 0, 0] = 1
        for t in range(width):
            v = forward[:, t] @ step * local[:, t]
            v = np.where(mask[:, t, None] > 0, v, forward[:, t])
            forward[:, t + 1] = v / v.sum(axis=1, keepdims=True)
        back, expected = np.ones((n, 2)), np.zeros((n, width))
        steps = np.zeros((2, 2))
        for t in range(width - 1, -1, -1):
            ahead = local[:, t] * back
            pair = forward[:, t, :, None] * step * ahead[:, None, :]
            pair = pair / pair.sum(axis=(1, 2), keepdims=True) * mask[:, t, None, None]
            steps += pair.sum(axis=0)
            expected[:, t] = pair[:, :, 1].sum(axis=1)
            v = ahead @ step.T
            back = np.where(mask[:, t, None] > 0, v / v.sum(axis=1, keepdims=True), back)
        miss = (gold - expected) * mask
        grad = np.zeros_like(params)
        np.add.at(grad, cue_of.reshape(-1), np.repeat(miss.reshape(-1), cue_of.shape[2]))
        grad[n_cues], grad[n_cues + 1] = 0.0, miss.sum()
        grad[-4:] = (gold_steps - steps).reshape(-1)
        grad = grad / n - 1e-4 * params
        first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad**2
        params = params + 0.1 * (first / (1 - 0.9**round_)) / (np.sqrt(second / (1 - 0.99**round_)) + 1e-8)
    return params[:n_cues], float(params[n_cues + 1]), params[-4:].reshape(2, 2)


def _fit_curve(sums: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Logistic curve from the logarithm of expected toxic words to the document label.

    Texts without any cue are left out: their labels say nothing about the curve.
    """
    x = np.stack([np.log(sums + 0.01), np.ones_like(sums)], axis=1)
    w = np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (weights * p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2)
        w = w + np.linalg.solve(hessian, x.T @ (weights * (labels - p)) - 0.05 * w)
    return max(0.0, float(w[0])), float(w[1])


def fit(
    docs: DataFrame, labels: DataFrame, max_rows: int = 12_000, max_cues: int = 3_000, max_sequences: int = 6_000
) -> ToxicityModel:
    """Fit the model to ``docs(doc_id, text)`` with ``labels(doc_id, toxic)``, ``toxic`` being 0 or 1.

    The model is fitted to at most about ``max_rows`` labelled documents, half
    of each label where there are enough; only these ids are broadcast.  Rows
    with another label or none are left out.  Without documents of both labels
    no cue can be found, and every text scores low.
    """
    rows = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    drawn_ids = _sample(rows, max_rows).dropDuplicates(["doc_id"])
    sample = stored(
        docs.select("doc_id", "text").join(F.broadcast(drawn_ids), "doc_id").select("text", "toxic"), "toxicity-sample"
    )
    sentences = stored(
        sample.select("text", "toxic")
        .mapInArrow(_sentences, "sentence string, toxic int")
        .where("sentence <> ''")
        .groupBy("sentence")
        .agg(F.min("toxic").alias("toxic")),
        "toxicity-sentences",
    )
    cues = _cues(sentences, max_cues)
    if not cues:
        return ToxicityModel(curve=(1.0, -1.0))
    number = {f: i for i, f in enumerate(cues)}
    draft = ToxicityModel({f: 1.0 for f in cues})

    def with_cue(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [any(map(draft.is_cue, WORD.findall(s))) for s in batch.column(0).to_pylist()]
            yield batch.append_column("cue", pa.array(hits, pa.bool_()))

    marked = sentences.mapInArrow(with_cue, "sentence string, toxic int, cue boolean")
    order = F.xxhash64("sentence")
    chosen = [
        r
        for wanted in ("toxic = 1 and cue", "toxic = 0 and cue", "not cue")
        for r in marked.where(wanted).orderBy(order).limit(max_sequences // 3).select("sentence", "toxic").collect()
    ]
    sequences, toxic = [], []
    for sentence, label in chosen:
        words = [[number[f] for f in word_features(w) if f in number] for w in WORD.findall(sentence)]
        parts = [words[i : i + WINDOW] for i in range(0, len(words), WINDOW)]
        sequences += parts
        toxic += [label] * len(parts)
    weights, bias, transitions = _train_field(sequences, toxic, len(cues))
    model = ToxicityModel(
        {f: float(weights[i]) for f, i in number.items()}, bias, tuple(map(tuple, transitions.tolist()))
    )

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [model.expected_words(t or "", *model.marginals(t or "")) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(sums, pa.float64()), batch.column(1)], ["s", "toxic"])

    pairs = sample.select("text", "toxic").mapInArrow(expected, "s double, toxic int").where("s > 0").collect()
    shares = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    drawn = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    weights = np.array([shares[r["toxic"]] / drawn[r["toxic"]] for r in pairs])
    model.curve = _fit_curve(
        np.array([r["s"] for r in pairs]), np.array([float(r["toxic"]) for r in pairs]), weights / weights.max()
    )
    return model


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score and toxic spans of every whole text.

    ``docs`` needs ``doc_id, text``; other columns are ignored.  Returns one
    row per input row: ``doc_id, score, predicted, spans`` with code point
    offsets.  NULL and empty texts get the lowest score.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = [model.judge(t) for t in batch.column(1).to_pylist()]
            scores = [s for s, _ in judged]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(scores, pa.float64()),
                    pa.array([int(s >= THRESHOLD) for s in scores], pa.int32()),
                    pa.array([x for _, x in judged], pa.string()),
                ],
                ["doc_id", "score", "predicted", "spans"],
            )

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "doc_id long, score double, predicted int, spans string"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs``, all columns, without the documents that the model rejects."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [model.judge(t)[0] < THRESHOLD for t in batch.column(at).to_pylist()]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
