"""Fingerprints against shares of n-grams counted one by one.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from metricloom.llm.fingerprints import as_text, contained, fingerprint, merged


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))


def grams(text: str) -> set[tuple[str, ...]]:
    w = text.split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}


def pair(spark, a, b):
    return spark.createDataFrame([(a, b)], "a string, b string").select(fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))


def test_containment_between_texts_of_very_different_lengths(spark):
    page, book = words(1, 1_500), words(2, 40_000)
    long = book + " " + " ".join(page.split()[:1_000])
    held = len(grams(page) & grams(long)) / len(grams(page))
    there, back = pair(spark, page, long).select(contained(F.col("a"), F.col("b")), contained(F.col("b"), F.col("a"))).first()
    assert abs(there - held) < 0.1
    assert abs(back - len(grams(page) & grams(long)) / len(grams(long))) < 0.01


def test_every_hash_below_the_limit_is_kept_and_no_other(spark):
    text = words(3, 4_000)
    all_hashes, few = spark.createDataFrame([(text,)], "t string").select(fingerprint(F.col("t"), 1), fingerprint(F.col("t"), 4)).first()
    assert len(all_hashes) == len(grams(text))
    assert few == [h for h in all_hashes if h < -(1 << 62) * 2 + (1 << 62)]


def test_fingerprints_of_parts_merge(spark):
    a, b = words(4, 300), words(5, 300)
    whole = spark.createDataFrame([(a, b, a + " " + b)], "a string, b string, c string")
    f = {c: fingerprint(F.col(c)) for c in "abc"}
    both, one = whole.select(merged(f["a"], f["b"]), f["c"]).first()
    assert set(both) <= set(one) and len(one) - len(both) <= 4


def test_short_empty_and_missing_texts(spark):
    texts = [None, "", " \n\t ", "one", " one\n", "two words", "x" * 300_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", fingerprint(F.col("text")).alias("f"))
    got = [r.f for r in rows.orderBy("id").collect()]
    assert [len(f) for f in got] == [0, 0, 0, 1, 1, 1, 1]
    assert got[3] == got[4] != got[5]
    assert rows.where("id = 3").select(as_text(F.col("f"))).first()[0] == f"{got[3][0] % (1 << 64):016X}"
    share = pair(spark, "", None).select(contained(F.col("a"), F.col("b")))
    assert share.first()[0] == 1.0
    assert pair(spark, "", "one").select(contained(F.col("a"), F.col("b")), contained(F.col("b"), F.col("a"))).first()[:] == (0.0, 0.0)
