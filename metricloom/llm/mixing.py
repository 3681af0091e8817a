"""Mix sources to target weights with pivotal dependent rounding.

Every document gets a fractional number of copies, ``target / size`` of its
source.  Whole copies are kept as they are; the fractions are rounded to 0 or
1 in pairs: expected words move at random from one document of the pair to
the other until one fraction is integral, and the other one meets the next
document.  A move keeps the pair's expected words, so a source's total only
changes when its very last fraction is rounded.  A random set of about
:data:`BLOCK` documents of each source is held back until then; these are
rounded last, from large to small, each making up for the error so far.

Pairs are formed in blocks of about :data:`BLOCK` documents.  Each block
leaves at most one fraction, the leftovers of :data:`BLOCK` blocks form a
block of the next level, and so on: a reduction tree whose depth is the
logarithm of the largest source.  A source with most of the rows is therefore
spread over as many tasks as any other data.  All work is done by built-in
Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.llm.storage import stored

BLOCK = 64
MAX_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in ``text``: runs without ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source from ``sizes(source, size)``.

    Sources in code point order, NULL last, weigh 1, 2, 3, 1, 2, 3, ... and
    share the words of all sources by weight.  A target stops at
    ``max_repeats`` times its source's words; what it leaves is shared by the
    others, again by weight.  With sources sorted by the share at which they
    are full, that common share is the largest of the shares that result from
    filling the first 0, 1, 2, ... sources.

    Returns ``source, source_size, n_units, target``.
    """
    per_source = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_units")
    )
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.pmod(F.row_number().over(by_name) - 1, F.lit(3)) + 1
    cap = F.col("source_size") * F.lit(float(max_repeats))
    weighted = per_source.withColumn("weight", weight.cast("double")).withColumn("cap", cap)
    everything = Window.partitionBy()
    before = (
        Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    left_words = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        weighted.withColumn("share", left_words / left_weight)
        .withColumn("share", F.max("share").over(everything))
        .select(
            "source",
            "source_size",
            "n_units",
            F.least(F.col("cap"), F.col("share") * F.col("weight")).alias("target"),
        )
    )


def _uniform(*key: Column) -> Column:
    """A number in [0, 1) that depends on ``key`` alone, so reruns agree."""
    return F.pmod(F.xxhash64(*key), F.lit(1 << 40)) / F.lit(float(1 << 40))


def _unit(u: Column, part: Column) -> Column:
    return F.struct(
        u["words"].alias("words"), u["unit"].alias("unit"), u["chance"].alias("chance"), part.alias("part")
    )


def _meet(acc: Column, new: Column) -> Column:
    """One step: the block's open fraction ``acc.open`` meets the document ``new``."""
    old = acc["open"]
    old_up, old_down = (1 - old["part"]) * old["words"], old["part"] * old["words"]
    new_up, new_down = (1 - new["part"]) * new["words"], new["part"] * new["words"]
    rise, fall = F.least(old_up, new_down), F.least(old_down, new_up)
    rises = new["chance"] * (rise + fall) < fall
    old_ends = F.when(rises, old_up <= new_down).otherwise(old_down <= new_up)
    moved = F.when(rises, rise).otherwise(-fall)
    closed = F.when(old_ends, _unit(old, F.when(rises, 1.0).otherwise(0.0))).otherwise(
        _unit(new, F.when(rises, 0.0).otherwise(1.0))
    )
    still_open = F.when(old_ends, _unit(new, new["part"] - moved / new["words"])).otherwise(
        _unit(old, old["part"] + moved / old["words"])
    )
    return F.struct(
        still_open.alias("open"), F.concat(acc["closed"], F.array(closed)).alias("closed")
    )


def _round_blocks(open_units: DataFrame, level: int) -> DataFrame:
    """Round all but one fraction of each block; the largest documents meet first."""
    block = F.floor(F.col("block") / F.lit(BLOCK**level))
    item = F.struct(
        F.col("words"),
        F.struct("doc_id", "size", "n_rows", "block").alias("unit"),
        _uniform(F.col("doc_id"), F.col("size"), F.lit(level)).alias("chance"),
        F.col("part"),
    )
    blocks = open_units.groupBy("source", block.alias("b")).agg(
        F.sort_array(F.collect_list(item), asc=False).alias("units")
    )
    first = F.struct(
        _unit(F.col("units")[0], F.col("units")[0]["part"]).alias("open"),
        F.slice(F.col("units"), 1, 0).alias("closed"),
    )
    rest = F.slice(F.col("units"), F.lit(2), F.size("units"))
    done = blocks.select("source", F.aggregate(rest, first, _meet).alias("r"))
    return done.select(
        "source",
        F.explode(
            F.concat(
                F.transform("r.closed", lambda u: F.struct(u.alias("u"), F.lit(True).alias("final"))),
                F.array(F.struct(F.col("r.open").alias("u"), F.lit(False).alias("final"))),
            )
        ).alias("x"),
    ).select("source", "x.u.unit.*", "x.u.words", "x.u.part", "x.final")


def _settle(acc: Column, unit: Column) -> Column:
    """Round ``unit`` so that it makes up for ``acc.owed``, the words still missing."""
    wanted = unit["part"] + acc["owed"] / unit["words"]
    part = F.when(wanted >= 0.5, 1.0).otherwise(0.0)
    return F.struct(
        ((wanted - part) * unit["words"]).alias("owed"),
        F.concat(acc["closed"], F.array(_unit(unit, part))).alias("closed"),
    )


def _round_last(units: DataFrame) -> DataFrame:
    """Round each source's last units, about :data:`BLOCK` at most, to meet its target."""
    item = F.struct("words", F.struct("doc_id", "size", "n_rows").alias("unit"), F.lit(0.0).alias("chance"), "part")
    per_source = units.groupBy("source").agg(F.sort_array(F.collect_list(item), asc=False).alias("units"))
    start = F.struct(F.lit(0.0).alias("owed"), F.slice("units", 1, 0).alias("closed"))
    settled = per_source.select(
        "source", F.explode(F.aggregate("units", start, _settle)["closed"]).alias("u")
    )
    return settled.select("source", "u.unit.*", "u.part")


def mix(docs: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Number of copies of every document in the mix.

    ``docs`` needs ``doc_id, source, text``; other columns are ignored.
    Returns one row per input row: ``doc_id, source, size, source_size,
    target, copies, taken`` with ``taken = copies * size``.

    Rows with equal id, source and size are decided together and get the same
    number of copies.  NULL and empty texts have size 0 and are rounded on
    their own; a NULL source is a source like any other.  An empty table
    gives an empty result.
    """
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    units = stored(
        sizes.groupBy("doc_id", "source", "size").agg(F.count("*").alias("n_rows")), "mix-units"
    )
    rows_of = units.select("source", (F.col("size") * F.col("n_rows")).alias("size"))
    targets = stored(source_targets(rows_of, max_repeats), "mix-targets")
    wanted = F.coalesce(F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size")), F.lit(0.0))
    whole = F.least(F.floor(wanted), F.lit(max_repeats))
    open_units = (
        units.join(F.broadcast(_named(targets)), F.col("source").eqNullSafe(F.col("t_source")))
        .withColumn("part", F.greatest(wanted - whole, F.lit(0.0)))
        .withColumn("words", (F.col("size") * F.col("n_rows")).cast("double"))
        .withColumn("block", F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("n_units") / BLOCK)))
        .withColumn(
            "last", F.pmod(F.xxhash64("size", "doc_id"), F.greatest(F.lit(2), F.ceil(F.col("n_units") / BLOCK))) == 0
        )
        .select("source", "doc_id", "size", "n_rows", "block", "words", "part", "last")
    )
    has_part = (F.col("part") > 0) & (F.col("words") > 0)
    alone = open_units.where(~has_part).withColumn(
        "part", (_uniform(F.col("doc_id"), F.col("size")) < F.col("part")).cast("double")
    )
    decided = [alone.select("source", "doc_id", "size", "n_rows", "part")]
    largest = targets.agg(F.max("n_units")).first()[0] or 0
    level, blocks, current = 0, -(-largest // BLOCK), open_units.where(has_part & ~F.col("last"))
    while True:
        done = stored(_round_blocks(current, level), "mix-level")
        decided.append(done.where("final").select("source", "doc_id", "size", "n_rows", "part"))
        current = done.where("not final").drop("final")
        if blocks <= 1:
            break
        level, blocks = level + 1, -(-blocks // BLOCK)
    kept_back = open_units.where(has_part & F.col("last"))
    columns = ["source", "doc_id", "size", "n_rows", "words", "part"]
    last = _round_last(current.select(columns).unionByName(kept_back.select(columns)))
    decided.append(last.select("source", "doc_id", "size", "n_rows", "part"))
    result = decided[0]
    for more in decided[1:]:
        result = result.unionByName(more)
    copies = (whole + F.round("part")).cast("int")
    return (
        result.join(F.broadcast(_named(targets)), F.col("source").eqNullSafe(F.col("t_source")))
        .withColumn("copies", copies)
        .withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n_rows"))))
        .select(
            "doc_id", "source", "size", "source_size", "target", "copies",
            (F.col("copies") * F.col("size")).cast("long").alias("taken"),
        )
    )


def _named(targets: DataFrame) -> DataFrame:
    return targets.withColumnRenamed("source", "t_source")


def repeat_documents(docs: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``docs`` with every row repeated as often as :func:`mix` takes it (0 times: left out)."""
    names = docs.columns
    copies = mix(docs, max_repeats).groupBy("doc_id", "source", "size").agg(F.first("copies").alias("copies"))
    keys = F.struct(*[F.col(f"c.{k}") for k in ("doc_id", "source", "size")])
    row = docs.select(F.struct(*names).alias("d"))
    same = F.struct(
        F.col("d.doc_id").alias("doc_id"),
        F.col("d.source").alias("source"),
        word_count(F.col("d.text")).alias("size"),
    )
    return (
        row.withColumn("k", same)
        .join(copies.alias("c").select(keys.alias("ck"), "copies"), F.col("k").eqNullSafe(F.col("ck")))
        .where("copies > 0")
        .select("d", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .select("d.*")
    )
