"""Near-duplicate texts: an n-gram Jaccard join through a MinHash LSH forest.

Texts are sets of word 5-grams; two texts are linked when their sets have a
Jaccard similarity of 0.8 or more.  Equal sets are first folded into one.

The forest has :data:`TREES` tries of MinHash signatures.  Two texts that share
a prefix of ``k`` values in one of them are compared.  Matching starts from
the longest prefix, which few pairs share, and shortens it until the chance
to meet a pair at the threshold reaches the target recall; the node at that
depth holds every longer match below it.  With the default recall
that is the whole signature of a tree, so texts are grouped by its hash.

Texts of one node stream past in sorted order and are compared, by signature,
with a few leaders only.  A text close to a leader needs no comparison of its
own: by the triangle inequality every text linked to it is near the leader
too.  So a node with any number of copies takes little memory.  An edge is only
written if it joins two groups of the node, which makes fewer edges than texts.
The groups found are then verified exactly, in blocks, so that every link is
counted and a large group is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.llm.graph import components
from metricloom.llm.storage import document_key, high_number, possibly_listed, stored

N_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9995
TREES = 16
MAX_DEPTH = 4
BLOCK = 1_000  # texts of a group that are verified against each other at once
SPREAD = np.float32(0.2)  # allowance for the error of a similarity estimated from signatures

_rng = np.random.default_rng(5)
_MULTIPLY = _rng.integers(1, 2**63, TREES * MAX_DEPTH, dtype=np.uint64) | np.uint64(1)
_ADD = _rng.integers(0, 2**63, TREES * MAX_DEPTH, dtype=np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def prefix_depth(threshold: float = THRESHOLD, recall: float = RECALL) -> int:
    """The longest prefix that finds pairs at ``threshold`` with the target recall."""
    depth = MAX_DEPTH
    while depth > 1 and 1 - (1 - threshold**depth) ** TREES < recall:
        depth -= 1
    return depth


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the text's word n-grams; a shorter text is one n-gram."""
    words = (text or "").split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = max(1, len(words) - N_WORDS + 1)
    out = np.zeros(n, np.uint64)
    for i in range(min(N_WORDS, len(words))):
        out = (out ^ (out >> np.uint64(29))) * _MIX + hashes[i : i + n]
    return np.unique((out ^ (out >> np.uint64(31))) * _MIX)


def signature(grams: np.ndarray) -> np.ndarray:
    """Smallest value of each hash function over all n-grams."""
    least = np.full(len(_ADD), np.iinfo(np.uint64).max)
    for start in range(0, len(grams), 4096):
        part = grams[start : start + 4096]
        np.minimum(least, (_MULTIPLY[:, None] * part + _ADD[:, None]).min(axis=1), out=least)
    return least


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets, signs = [], []
        for text in batch.column(3).to_pylist():
            grams = shingles(text)
            sets.append(xxhash.xxh3_128_digest(grams.tobytes()) if len(grams) else None)
            signs.append(signature(grams).tobytes() if len(grams) else None)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(sets, pa.binary()), pa.array(signs, pa.binary())],
            ["key", "doc_id", "text_hash", "same", "sign"],
        )


def _nodes(depth: int):
    """One row per text and tree: the node's key and a short form of the signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            signs = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64).reshape(-1, TREES, MAX_DEPTH)
            keys = np.tile(np.arange(TREES, dtype=np.uint64), (len(signs), 1))
            for k in range(depth):
                keys = (keys ^ (keys >> np.uint64(32))) * _MIX + signs[:, :, k]
            short = (signs.reshape(len(signs), -1) >> np.uint64(40)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys.astype(np.int64).reshape(-1)),
                    pa.array(np.repeat(batch.column(0).to_numpy(), TREES)),
                    pa.array([s for s in map(bytes, short) for _ in range(TREES)], pa.binary()),
                ],
                ["key", "doc_id", "sign"],
            )

    return run


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges that join each node's texts through its leaders; rows come sorted by key."""
    near, close = 1 - 2 * (1 - THRESHOLD) - SPREAD, THRESHOLD
    last, leaders, ids = None, np.empty((0, TREES * MAX_DEPTH), np.uint8), []
    group = np.empty(0, np.int64)  # of each leader
    for batch in batches:
        keys = batch.column(0).to_numpy()
        docs = batch.column(1).to_numpy()
        alone = np.ones(len(keys), bool)
        alone[1:] &= keys[1:] != keys[:-1]
        alone[:-1] &= keys[:-1] != keys[1:]
        alone[:1] &= len(keys) > 0 and keys[0] != last
        alone[-1:] = False  # the node may go on in the next batch
        a, b = [], []
        for i in np.flatnonzero(~alone):
            sign = np.frombuffer(batch.column(2)[i].as_buffer(), np.uint8)
            if keys[i] != last:
                last, leaders, ids, group = keys[i], sign[None], [int(docs[i])], np.zeros(1, np.int64)
                continue
            alike = (leaders == sign).mean(axis=1)
            hits = np.flatnonzero(alike >= near)
            joined, one_of_each = np.unique(group[hits], return_index=True)
            a += [int(docs[i])] * len(joined)
            b += [ids[k] for k in hits[one_of_each]]
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
            if not len(hits) or alike.max() < close:
                leaders = np.concatenate([leaders, sign[None]])
                ids.append(int(docs[i]))
                group = np.append(group, joined[0] if len(joined) else group.max() + 1)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Runs of rows with an equal first column; rows must come sorted by it."""
    open_parts: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        if open_parts and open_parts[-1].column(0)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(open_parts)
            open_parts = []
        for start, end in zip(cuts, cuts[1:]):
            open_parts.append(batch.slice(start, end - start))
            if end < len(keys):
                yield pa.Table.from_batches(open_parts)
                open_parts = []
    if open_parts:
        yield pa.Table.from_batches(open_parts)


def _similarities(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Exact Jaccard similarity of every set of ``left`` with every set of ``right``."""
    sizes = [np.array([len(s) for s in side], np.float32) for side in (left, right)]
    common = np.zeros((len(left), len(right)), np.float32)
    if len(left) * len(right) <= 64:
        for i, a in enumerate(left):
            for j, b in enumerate(right):
                at = np.minimum(np.searchsorted(b, a), len(b) - 1)
                common[i, j] = (b[at] == a).sum()
    else:
        known = np.intersect1d(np.concatenate(left), np.concatenate(right))
        for start in range(0, len(known), 2048):
            part = known[start : start + 2048]
            tables = []
            for side in (left, right):
                table = np.zeros((len(side), len(part)), np.float32)
                for i, s in enumerate(side):
                    own = s[np.searchsorted(s, part[0]) : np.searchsorted(s, part[-1], "right")]
                    at = np.searchsorted(part, own)
                    table[i, at[part[at] == own]] = 1
                tables.append(table)
            common += tables[0] @ tables[1].T
    return common / (sizes[0][:, None] + sizes[1] - common)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per pair of blocks: each text's number of links, and one link that joins it to the others."""
    for group in groups(batches):
        docs, sides = group.column("doc_id").to_numpy(), group.column("side").to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in group.column("grams")]
        same = not (sides == 1).any()
        left = np.flatnonzero(sides == 0)
        right = left if same else np.flatnonzero(sides == 1)
        links = _similarities([sets[i] for i in left], [sets[i] for i in right]) >= THRESHOLD
        if same:
            np.fill_diagonal(links, False)
        node, other, n = [], [], []
        parent = list(range(len(docs)))

        def root(i: int) -> int:
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i

        for i, row in zip(left, links):
            hits = right[np.flatnonzero(row)]
            node.append(int(docs[i])), other.append(int(docs[i])), n.append(len(hits))
            for j in hits:
                a, b = root(int(i)), root(int(j))
                if a != b:
                    parent[a] = b
                    node.append(int(docs[i])), other.append(int(docs[j])), n.append(0)
        if not same:
            for j, count in zip(right, links.sum(axis=0)):
                node.append(int(docs[j])), other.append(int(docs[j])), n.append(int(count))
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (node, other, n)], ["a", "b", "n"])


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grams = pa.array([shingles(t).tobytes() for t in batch.column(3).to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], grams], ["doc_id", "root", "blocks", "grams"])


def _numbered_sets(signed: DataFrame) -> DataFrame:
    """One row per set of n-grams: its ``node`` number, its first text (``key, text_hash``), rows and signature.

    The number is the smallest id that has the set.  If several sets have the
    same smallest id, one keeps it and the others get high numbers.
    """
    sets = stored(
        signed.where("same is not null")
        .groupBy("same")
        .agg(F.min(F.struct("key", "text_hash")).alias("first"), F.count("*").alias("n"), F.min("sign").alias("sign"))
        .select("same", "first.*", "n", "sign"),
        "copies",
    )
    shared = stored(
        sets.groupBy("key").agg(F.min("same").alias("owner"), F.count("*").alias("sets")).where("sets > 1").drop("sets"),
        "shared-ids",
    )
    other = F.coalesce(F.col("same") != F.col("owner"), F.lit(False))
    return sets.join(shared, "key", "left").select(
        F.when(other, high_number("same")).otherwise(F.col("key")).alias("node"), "same", "key", "text_hash", "n", "sign"
    )


def _classed(docs: DataFrame, recall: float) -> DataFrame:
    """What :func:`near_duplicates` returns, with ``key, text_hash, same`` of each row and whether its text ``stays``."""
    signed = stored(
        docs.select(
            document_key().alias("key"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text"
        ).mapInArrow(_sign, "key long, doc_id long, text_hash long, same binary, sign binary"),
        "signatures",
    )
    sets = _numbered_sets(signed)
    nodes = sets.select("node", "sign").mapInArrow(
        _nodes(prefix_depth(recall=recall)), "key long, doc_id long, sign binary"
    )
    edges = nodes.repartition("key").sortWithinPartitions("key").mapInArrow(_meet, "a long, b long")
    stars = components(edges)
    roots = stars.select("root").distinct().selectExpr("root node", "root")
    members = stars.unionByName(roots)
    sizes = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    first_texts = sets.select("node", "key", "text_hash")
    members = stored(members.join(sizes, "root").join(first_texts, "node"), "groups")
    texts = docs.select(document_key().alias("key"), F.xxhash64("text").alias("text_hash"), "text")
    texts = possibly_listed(texts, members.select("key")).where("maybe")
    grams = (
        members.join(texts, ["key", "text_hash"])
        .select("node", "root", "blocks", "text")
        .mapInArrow(_grams, "doc_id long, root long, blocks int, grams binary")
        .dropDuplicates(["doc_id"])
    )
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = grams.withColumn("block", block).withColumn("other", other).select(
        F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other")).alias("pair"),
        "doc_id",
        (F.col("block") > F.col("other")).cast("int").alias("side"),
        "grams",
    )
    verified = stored(
        pairs.repartition("pair").sortWithinPartitions("pair").mapInArrow(_verify, "a long, b long, n long"), "links"
    )
    n_links = verified.groupBy("a").agg(F.sum("n").alias("n_links")).withColumnRenamed("a", "node")
    class_of = components(verified.select("a", "b"))
    judged = (
        sets.selectExpr("node", "same", "struct(key, text_hash) first", "n")
        .join(n_links, "node", "left")
        .join(class_of, "node", "left")
        .select("same", "first", "n", "n_links", F.coalesce("root", "node").alias("class_id"), F.col("root").isNull().alias("leads"))
    )
    return signed.drop("sign").join(judged, "same", "left").select(
        "key",
        "text_hash",
        "same",
        F.expr("leads and first = struct(key, text_hash)").alias("stays"),
        "doc_id",
        F.coalesce("class_id", "key").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        (F.coalesce("n", F.lit(1)) - 1).cast("long").alias("n_copies"),
    )


def near_duplicates(docs: DataFrame, recall: float = RECALL) -> DataFrame:
    """Class and number of links of every text.

    ``docs`` needs ``doc_id, text``; other columns are ignored.  Returns one
    row per input row: ``doc_id``, ``class_id`` (the smallest id among the
    texts it is linked to, directly or through others, and their copies),
    ``n_links`` (different sets of n-grams it is linked to) and ``n_copies``
    (other rows with the same set).  Texts without words, NULL among them,
    are never linked and have no copies.  Rows that share an id are taken as
    copies only if their texts are; of different classes with the same smallest
    id, all but one have a high number made from a text instead.  Documents
    without id take part like all others; a class of such documents alone has
    such a number too.
    """
    return _classed(docs, recall).select("doc_id", "class_id", "n_links", "n_copies")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs``, all columns, with only one row of each class of near duplicates.

    That is a row with the class's smallest id.  Repeated rows are near
    duplicates too.  All rows without words stay.
    """
    texts = (
        _classed(docs, RECALL)
        .where("same is not null")
        .groupBy("key", "text_hash")
        .agg(F.max("stays").alias("stays"), F.count("*").alias("n"))
    )
    # Most rows are the only ones with their text and stay; the others are listed here.
    listed = stored(texts.where("not stays or n > 1").select("key", "text_hash", "stays"), "near-copies")
    rows = docs.select(document_key().alias("key"), F.xxhash64("text").alias("text_hash"), F.struct(*docs.columns).alias("row"))
    both = ["key", "text_hash"]
    marked, repeats = possibly_listed(rows, listed.select("key")), listed.where("stays").select(both)
    once = marked.where("maybe").drop("maybe").join(listed, both, "left_anti").unionByName(marked.where("not maybe").drop("maybe"))
    again = possibly_listed(rows, repeats.select("key")).where("maybe").drop("maybe")
    return once.unionByName(again.join(repeats, both).dropDuplicates(both)).select("row.*")
