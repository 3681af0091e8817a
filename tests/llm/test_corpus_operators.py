"""Corpus operators against brute force, the sentencepiece library and hand-made cases.

All texts, addresses and numbers in this file are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricloom.llm import (
    exact_search,
    jaccard,
    licenses,
    mixing,
    pii,
    posting_lists,
    sentence_spans,
    sentencepiece_bpe,
    toxicity,
    url_filter,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, n: int = 8) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)) + "."


def documents(spark, texts, sources=None):
    rows = [(i, t, "en", sources[i] if sources else "s", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


# -- URL rules ---------------------------------------------------------------

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block"}


def test_longest_rule_decides(spark):
    urls = {
        "https://A.Example.net/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/fr/": ("example.net", "/fr/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://example.com/de/#top": ("example.com", "/de/", "example.com/de/", "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, RULES).collect()}
    assert got == dict(enumerate(urls.values()))


def test_colliding_digests_are_told_apart(monkeypatch, tmp_path):
    monkeypatch.setattr(url_filter, "_digests", lambda keys: np.zeros(len(keys), np.uint64))
    for part, content in url_filter.RuleIndex.files(RULES).items():
        (tmp_path / f"r.{part}").write_bytes(content)
    index = url_filter.RuleIndex(str(tmp_path), "r")
    assert index.judge(["b.net", "b.org"], ["/x", "/x"]) == [("net/", "block"), (None, None)]


# -- SentencePiece -----------------------------------------------------------


def test_ids_and_text_equal_the_library():
    codec = sentencepiece_bpe.codec(sentencepiece_bpe.model_bytes())
    rng = random.Random(1)
    parts = ["a", "the", " ", "  ", "\n", "▁", ".", ",", "é", "​", "🤗", "x" * 70, "\x00", "Ab3", "_", "中文", "n't"]
    texts = ["", " "] + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 30))) for _ in range(500)]
    texts.append("ab" * 20_000)
    theirs = codec.library.encode(texts, add_bos=True, add_eos=True)
    assert [codec.encode(t) for t in texts] == theirs
    assert codec.differences == 0
    assert [codec.decode(ids) for ids in theirs] == [codec.library.decode(ids) for ids in theirs]


def test_null_text_encodes_as_empty(spark):
    out = sentencepiece_bpe.encode_documents(documents(spark, [None, ""]), sentencepiece_bpe.model_bytes()).collect()
    empty = hashlib.sha256(b"").hexdigest()
    assert [(r.n_tokens, r.ids, r.decoded_sha256) for r in out] == [(2, [1, 2], empty)] * 2


# -- Mixing ------------------------------------------------------------------


def test_sources_meet_their_targets(spark):
    rng = random.Random(2)
    texts = ["w " * rng.choice((3, 10, 40, 200)) for _ in range(900)] + [None, ""]
    sources = [rng.choice(("a", "a", "a", "b", "c", None)) for _ in texts]
    docs = documents(spark, texts, sources)
    rows = mixing.mix(docs).collect()
    assert len(rows) == len(texts)
    assert max(r.copies for r in rows) <= 3
    for source in {"a", "b", "c", None}:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 40
    assert sorted(rows, key=str) == sorted(mixing.mix(docs).collect(), key=str)


def test_full_sources_leave_their_share_to_others(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1), ("c", 100)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 198 / 4, "b": 3.0, "c": 198 * 3 / 4})


def test_repeated_rows_and_empty_tables_can_be_mixed(spark):
    docs = documents(spark, ["a b c"] * 3).withColumn("doc_id", F.lit(7).cast("long"))
    assert len({r.copies for r in mixing.mix(docs).collect()}) == 1
    assert mixing.repeat_documents(docs).count() == 3
    assert mixing.mix(docs.limit(0)).collect() == []


# -- Personal data -----------------------------------------------------------

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_base_spans_equal_the_plain_patterns():
    def plain(text):
        for kind, pattern in BASE.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m.group())
                fits = {
                    "email": True,
                    "ip": kind == "ip" and all(int(p) <= 255 for p in m.group().split(".")),
                    "card": 13 <= len(digits) <= 19 and pii.luhn(digits),
                    "phone": 9 <= len(digits) <= 15,
                }
                if fits[kind]:
                    yield (kind, *m.span())

    rng = random.Random(3)
    parts = [*"0123456789.-+@ ()ab%é", "4041894974608795", "a@b.c", "1.2.3.4", "+1 (555) 555-1234"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 24)))
        assert sorted(pii.base_spans(text)) == sorted(plain(text))


def test_weak_labels_add_values_that_touch_others(spark):
    clear = ["write to ab@example.com", "call +1 (269) 555-3296 now", "card 4041894974608795 end", "nothing 12 here"]
    hidden = "call +1 (269) 555-3296 4524132264652876 and go"
    docs = documents(spark, clear * 20 + [hidden, None, ""])
    model = pii.fit(docs)
    spans = [hidden[a:b] for _, a, b in model.spans(hidden)[1]]
    assert "4524132264652876" in spans and not pii.base_spans(hidden)
    texts = [r.text for r in pii.redact(docs, model).orderBy("doc_id").collect()]
    assert texts[0] == "write to <email>" and texts[3] == clear[3] and texts[-2:] == [None, ""]


# -- Toxicity ----------------------------------------------------------------


def test_toxic_words_are_learnt_and_located(spark):
    rng = random.Random(4)
    bad = ["vilest", "foulness", "rotter"]
    texts, labels = [], []
    for i in range(400):
        words = [sentence(rng) for _ in range(4)]
        if i % 4 == 0:
            words = [f"{w[:-1]} {rng.choice(bad)} {rng.choice(bad)}." for w in words]
        texts.append(" ".join(words))
        labels.append((i, int(i % 4 == 0)))
    docs = documents(spark, texts + [None, ""])
    known = spark.createDataFrame([x for x in labels if x[0] < 300], "doc_id long, toxic int")
    model = toxicity.fit(docs, known)
    got = {r.doc_id: r for r in toxicity.score_documents(docs, model).collect()}
    unseen = [i for i, _ in labels[300:]]
    assert np.mean([got[i].predicted == labels[i][1] for i in unseen]) > 0.95
    assert got[400].predicted == got[401].predicted == 0 and got[400].spans == ""
    start, end = map(int, got[300].spans.split(",")[0].split(":"))
    assert set(texts[300][start:end].split()) <= set(bad)
    assert toxicity.drop_toxic(docs, model).columns == docs.columns


def test_marginals_equal_enumeration():
    model = toxicity.ToxicityModel({"bad": 3.0, "odd": 1.5}, -1.0, ((0.3, -0.4), (-0.2, 0.6)))
    words = "a bad b c odd bad d".split()
    total, toxic = 0.0, np.zeros(len(words))
    for code in range(2 ** len(words)):
        states = [code >> i & 1 for i in range(len(words))]
        score = sum(model.transitions[a][b] for a, b in zip([0, *states], states))
        score += sum(y * (model.bias + model.weights.get(w, 0.0)) for w, y in zip(words, states))
        total += np.exp(score)
        toxic += np.exp(score) * np.array(states)
    _, got = model.marginals(" ".join(words))
    assert got == pytest.approx([(toxic / total)[i] for i in (1, 4, 5)])


# -- Licences ----------------------------------------------------------------


def test_notices_are_told_from_other_mentions(spark):
    rng = random.Random(5)
    notices = {
        "Released under the MIT License.": "mit",
        "This file is licensed under the Apache License, Version 2.0.": "apache",
        "Licensed under CC BY-NC 4.0.": "cc",
        "The fishing licence costs more this year, said the public office.": "",
        "": "",
    }
    texts = [f"{sentence(rng)}\n{n}\n{sentence(rng)}" for n in notices] + [None] + [sentence(rng) for _ in range(50)]
    docs = documents(spark, texts)
    got = licenses.scan_documents(docs, licenses.fit(docs)).orderBy("doc_id").collect()
    assert [r.families for r in got[: len(notices)]] == list(notices.values())
    assert all(r.families == "" for r in got[len(notices) :])
    start, end = map(int, got[0].spans.split(":")[1:])
    assert texts[0][start:end] == "Released under the MIT License."


def test_notices_run_over_line_feeds(spark):
    header = (
        " * This program is free software; you can redistribute it and/or modify\n"
        " * it under the terms of the GNU General Public License as published by\n"
        " * the Free Software Foundation.\n"
    )
    model = licenses.fit(documents(spark, [sentence(random.Random(11)) for _ in range(50)]))
    ((family, _, start, end),) = model.scan(header)
    assert family == "gpl"
    assert header[start:end].startswith("you can redistribute") and header[start:end].endswith("Public License")


def test_every_notice_of_a_line_is_returned(spark):
    model = licenses.fit(documents(spark, [sentence(random.Random(12)) for _ in range(50)]))
    families = lambda text: [f for f, *_ in model.scan(text)]
    assert families("licensed under the MIT License or the Apache License, Version 2.0") == ["mit", "apache"]
    assert families("Licensed under the Apache License, Version 2.0 or the MIT license.") == ["apache", "mit"]
    assert families("Released under the MIT License and the fishing license costs more.") == ["mit"]
    far = sentence(random.Random(13), 40)
    text = f"Released under the MIT License. {far} Licensed under the BSD License. {far} Released under the MIT License."
    assert families(text) == ["mit", "bsd", "mit"]
    assert [text[a:b] for *_, a, b in model.scan(text)] == text.replace(far, "|").split(" | ")


def test_other_licences_do_not_get_a_listed_name(spark):
    model = licenses.fit(documents(spark, [sentence(random.Random(15)) for _ in range(50)]))
    notices = {
        "Released under the ISC license.": "unknown",
        "Licensed under the ISC license.": "unknown",
        "Licensed under the Boost license.": "unknown",
        "Distributed under the Boost Software License, Version 1.0.": "unknown",
        "Released under the zlib license.": "unknown",
        "Licensed under the Microsoft Public License version 2.0.": "unknown",
        "Licensed under the Quux Public License version 2.0.": "unknown",  # a made-up name
        "Licensed under the GNU Free Documentation License, version 1.3.": "unknown",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software": "unknown",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
        "Licensed under the GNU Lesser General Public License, version 3.": "lgpl",
        "This work is licensed under the GNU Affero General Public License, version 3.": "agpl",
        "This work is licensed under the GNU General Public License, version 2.": "gpl",
        "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl",
        "SPDX-License-Identifier: GPL-2.0-or-later": "gpl",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "lgpl",
        "Licensed under the Mozilla Public License version 2.0.": "mpl",
        "Licensed under the BSD license.": "bsd",
    }
    assert {text: ",".join(f for f, *_ in model.scan(text)) for text in notices} == notices
    clause = "You may not use this file except in compliance with the License."
    families = lambda text: {f for f, *_ in model.scan(text)}
    assert families(f"Licensed under the Apache License, Version 2.0. {clause}") == {"apache"}
    assert families(f"This file is licensed under the Mozilla Public License version 1.1. {clause}") == {"mpl"}


def test_examples_come_from_all_lines(spark):
    rng = random.Random(14)
    docs = documents(spark, ["\n".join(f"{k} {sentence(rng)}" for k in range(10)) for _ in range(40)])
    drawn = licenses.sample_paragraphs(docs, 100)
    assert {line.split()[0] for line in drawn} == set("0123456789")
    assert drawn == licenses.sample_paragraphs(docs.repartition(7).orderBy(F.desc("doc_id")), 100)


# -- Repeated passages -------------------------------------------------------


def test_later_copies_of_a_passage_are_removed(spark):
    rng = random.Random(6)
    passage = " ".join(sentence(rng) for _ in range(7))
    own = [" ".join(sentence(rng) for _ in range(5)) for _ in range(3)]
    texts = [f"{o} {passage} {sentence(rng)}" for o in own] + ["short.", None, ""]
    got = sentence_spans.remove_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    assert got[0].text == texts[0] and got[0].removed == ""
    for r in got[1:3]:
        assert passage not in r.text and r.text.startswith(own[r.doc_id])
        assert r.n_removed == len(passage) + 1
    assert [r.text for r in got[3:]] == texts[3:]


def test_passages_without_punctuation_are_removed(spark):
    rng = random.Random(9)
    plain = lambda n: sentence(rng, n)[:-1]
    passage = plain(60)
    texts = [plain(300), f"{plain(33)} {passage} {plain(47)}", f"{plain(58)} {passage} {plain(21)}"]
    texts += [texts[0], "ha " * 100]
    got = sentence_spans.remove_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in got[:2]] == texts[:2]
    assert got[3].text == "" and got[3].removed == f"0:{len(texts[0])}"
    start, end = map(int, got[2].removed.split(":"))
    assert texts[2][start:end].strip() in passage and end - start > len(passage) / 2
    assert got[4].text == "ha " * 20


def test_every_passage_of_50_words_holds_a_run():
    rng = random.Random(10)
    for _ in range(2_000):
        ends = rng.choice(([""], ["", "", "", ","], ["", "."]))
        some = lambda n: [f"{rng.randrange(400)}{rng.choice(ends)}" for _ in range(n)]
        passage = some(50)
        runs = [sentence_spans.passage_runs(" ".join(some(30) + passage + some(30)))[0] for _ in range(2)]
        assert np.intersect1d(*runs).size


# -- Near duplicates ---------------------------------------------------------


def test_classes_and_links_equal_brute_force(spark):
    rng = random.Random(7)
    texts = []
    for _ in range(25):
        base = " ".join(sentence(rng) for _ in range(12)).split()
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "other"
            texts.append(" ".join(copy))
    texts += ["same text", "same text", "", None]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    close = lambda a, b: bool(a and b) and len(a & b) / len(a | b) >= 0.8
    got = {r.doc_id: r for r in jaccard.near_duplicates(documents(spark, texts)).collect()}
    class_of = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if close(sets[i], sets[j]) and class_of[i] != class_of[j]:
                low, high = sorted((class_of[i], class_of[j]))
                class_of = [low if c == high else c for c in class_of]
    for i, s in enumerate(sets):
        links = {frozenset(x) for x in sets if x != s and close(x, s)}
        assert (got[i].class_id, got[i].n_links) == (class_of[i], len(links))
    assert jaccard.keep_one_of_each(documents(spark, texts)).count() == len(set(class_of))


# -- Vector searches ---------------------------------------------------------


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 16))
    rows = [(i, (centres[i % 6] + rng.normal(size=16) * 0.6).tolist()) for i in range(1500)]
    rows += [(2000 + i, rows[0][1]) for i in range(60)]  # many copies of one vector
    rows += [(3000, None), (3010, [None] * 16), (3020, [float("nan")] * 16), (3030, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    return table, [r for r in rows if r[0] < 3000]


def best_rows(rows, value, step, k):
    ids, v = np.array([i for i, _ in rows]), value(np.array([x for _, x in rows]))
    for q in np.flatnonzero(ids % step == 0):
        scores = np.array([x @ v[q] if i != q else -np.inf for i, x in enumerate(v)]).round(9)
        order = np.lexsort((ids, -scores))[:k]
        yield int(ids[q]), [int(i) for i in ids[order]]


def test_exact_search_equals_brute_force(vectors):
    table, rows = vectors
    found = exact_search.exact_neighbours(table, F.col("vec_id") % 10 == 0, 10).orderBy("query_id", "rank").collect()
    got = {}
    for r in found:
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == dict(best_rows(rows, lambda v: np.floor(v * 1024), 10, 10))


def test_approximate_search_finds_most_neighbours(vectors):
    table, rows = vectors
    found = posting_lists.near_neighbours(table, F.col("vec_id") % 20 == 0, 20).collect()
    truth = dict(best_rows(rows, lambda v: v, 20, 20))
    hits = sum(r.vec_id in truth[r.query_id] for r in found)
    assert hits / sum(map(len, truth.values())) >= 0.9
    assert len(found) == 20 * len(truth)
