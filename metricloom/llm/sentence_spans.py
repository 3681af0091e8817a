"""Remove passages that repeat across documents, by sliding runs of pieces.

A text is cut into clauses, and long clauses into pieces of at most
:data:`PIECE` words.  Those cuts are chosen by the words around them alone, so
copies of a passage are cut alike wherever they stand.  From every cut on, the
fewest pieces that make up :data:`MIN_WORDS` words form a run, and so do the
fewest pieces before every cut.  Every repeated passage of 50 words or more
holds whole runs, with or without punctuation.

Runs are hashed and joined over the whole corpus.  The first place where a run
occurs (smallest document id, then first in the text) keeps it; all pieces that
another occurrence covers are removed.  The places of a run that makes up more
than a thousandth of all repeats are spread over several tasks; there are
fewer than a thousand such runs, however large the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.llm.storage import document_key, stored

MIN_WORDS = 20
PIECE = 10  # words of a piece at most
PARTS = 64  # tasks that share the places of a very common run
SENTENCE = re.compile(r"[^.!?,;:\n]*[.!?,;:\n]+\s*|[^.!?,;:\n]+\Z")
WORD = re.compile(r"\S+")
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the odd base, and of its inverse modulo 2**64, for at least ``n`` places."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            factors = np.full(2 * n, base, np.uint64)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    return _powers


def _cuts(hashes: np.ndarray, clauses: np.ndarray) -> np.ndarray:
    """Where pieces start, as word numbers, and the number of words.

    ``clauses`` has the first word of every clause.  Of any :data:`PIECE` words
    in a row that start no clause, the one with the smallest hash starts a piece.
    """
    n = len(hashes)
    starts = np.zeros(n + 1, bool)
    starts[clauses] = starts[0] = starts[n] = True
    before = np.cumsum(starts)
    rows = np.flatnonzero(before[PIECE - 1 : n] == before[: max(0, n - PIECE + 1)]) if n > PIECE else np.empty(0, int)
    rows = rows[~starts[rows]]
    least, at = hashes[rows], rows.copy()
    for k in range(1, PIECE):
        value = hashes[rows + k]
        smaller = value < least
        least[smaller], at[smaller] = value[smaller], rows[smaller] + k
    starts[at] = True
    return np.flatnonzero(starts)


def passage_runs(text: str, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and end (exclusive) of every run of ``text``, in order; shorter texts have none."""
    clauses = [s.split() for s in SENTENCE.findall(text)]
    words = [w for c in clauses for w in c]
    n = len(words)
    if n < min_words:
        return np.empty(0, np.int64), np.empty(0, int), np.empty(0, int)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, n)
    cuts = _cuts(hashes, np.cumsum([len(c) for c in clauses]))
    first, last = cuts[cuts + min_words <= n], cuts[cuts >= min_words]
    starts = np.concatenate([first, cuts[np.searchsorted(cuts, last - min_words, "right") - 1]])
    ends = np.concatenate([cuts[np.searchsorted(cuts, first + min_words)], last])
    starts, ends = np.divmod(np.unique(starts * (n + 1) + ends), n + 1)
    up, down = _power_tables(n + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * down[:n], dtype=np.uint64)])
    runs = (sums[ends] - sums[starts]) * up[starts]
    return (runs ^ (runs >> np.uint64(32))).astype(np.int64), starts, ends


def _runs(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in range(3)]
            again = [np.empty(0, bool)]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                hashes, starts, ends = passage_runs(text or "", min_words)
                _, first, same = np.unique(hashes, return_index=True, return_inverse=True)
                repeats = starts >= ends[first][same]  # what overlaps the first place is part of it
                for column, values in zip(columns, (hashes, np.full(len(hashes), doc_id), np.arange(len(hashes)))):
                    column.append(values)
                again.append(repeats)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c).astype(np.int64)) for c in columns] + [pa.array(np.concatenate(again))],
                ["run", "key", "place", "again"],
            )

    return run


def remove_runs(
    text: str, places: list[int], runs: list[int], min_words: int = MIN_WORDS
) -> tuple[str, list[tuple[int, int]]]:
    """``text`` without its ``runs``, the numbers of which are ``places``, and the offsets removed.

    A run that is not at its place belongs to another text with the same id and is passed over.
    """
    hashes, starts, ends = passage_runs(text, min_words)
    offsets, at = [], 0
    for clause in SENTENCE.findall(text):
        offsets += [at + m.start() for m in WORD.finditer(clause)]
        at += len(clause)
    offsets = [0, *offsets[1:], len(text)]
    covered = np.zeros(len(offsets), int)
    for place, run in zip(places, runs):
        if place < len(hashes) and hashes[place] == run:
            covered[starts[place]] += 1
            covered[ends[place]] -= 1
    gone = np.concatenate([[False], np.cumsum(covered) > 0])
    edges = [offsets[i] for i in np.flatnonzero(gone[1:] != gone[:-1])]
    spans = list(zip(edges[::2], edges[1::2]))
    kept = [text[a:b] for a, b in zip([0, *edges[1::2]], [*edges[::2], len(text)])]
    return "".join(kept), spans


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every text without passages that already occur elsewhere.

    ``docs`` needs ``doc_id, text``; other columns are ignored.  Returns one
    row per input row: ``doc_id``, ``text`` (what is left), ``n_removed``
    (characters taken out) and ``removed`` (``start:end`` of each passage in
    the original text, in code points, joined by commas).  Of equal texts the
    one with the smallest id stays, without what it repeats itself; those
    without id come last.  Rows
    that share an id count as one document, which keeps what only they hold.
    NULL and empty texts, and texts shorter than a run, stay as they are.
    """
    texts = docs.select(document_key().alias("key"), "text", F.col("doc_id").cast("long").alias("doc_id"))
    runs = texts.select("key", "text").mapInArrow(_runs(min_words), "run long, key long, place long, again boolean")
    repeated = stored(
        runs.groupBy("run").agg(F.min("key").alias("first_key"), F.count("*").alias("n")).where("n > 1"), "repeated-runs"
    )
    total = repeated.agg(F.sum("n")).first()[0] or 0
    common = F.col("n") * 1_000 > total
    parts = F.sequence(F.lit(0), F.when(common, PARTS - 1).otherwise(0))
    firsts = repeated.select("run", "first_key", F.explode(parts).alias("part"))
    marked = runs.join(F.broadcast(repeated.where(common).select("run", F.lit(True).alias("common"))), "run", "left")
    part = F.when(F.col("common"), F.pmod(F.xxhash64("key"), F.lit(PARTS))).otherwise(0).cast("int")
    places = (
        marked.withColumn("part", part)
        .join(firsts, ["run", "part"])
        .where("key <> first_key or again")
        .groupBy("key")
        .agg(F.collect_set(F.struct("place", "run")).alias("at"))
        .select("key", "at.place", "at.run")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, counts, removed = [], [], []
            for text, places, found in zip(*(c.to_pylist() for c in batch.columns[1:])):
                rest, spans = remove_runs(text, places, found, min_words) if places and text else (text, [])
                left.append(rest)
                counts.append(sum(b - a for a, b in spans))
                removed.append(",".join(f"{a}:{b}" for a, b in spans))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(left, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.string())],
                ["doc_id", "text", "n_removed", "removed"],
            )

    return texts.join(places, "key", "left").select("doc_id", "text", "place", "run").mapInArrow(
        run, "doc_id long, text string, n_removed long, removed string"
    )
