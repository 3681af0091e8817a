"""A semantic model: tables, relationships, facts, dimensions and metrics.

Users declare the model once and ask for metrics by dimensions.  The model
composes DataFrame joins and aggregations; Catalyst does the rest.

How a query is planned
----------------------
Every metric belongs to one table and is aggregated over that table's rows,
so a metric never double counts when the query also joins other tables.
Metrics of different tables are computed separately and combined on the
dimension values.

Within one table the aggregation is pushed below the joins (eager
aggregation): rows are first reduced to one partial state per foreign key
and the dimensions already known, then joined to the parent, reduced
again, and so on up the relationship chain.  Each join therefore sees at
most one row per parent key, which keeps a key that owns a large share of
the rows (one huge order, one busy customer) from landing in a single task,
and map-side partial aggregation shrinks every shuffle.  Parents declared
with a row bound (small reference tables) are joined without a reduction
step, since Spark broadcasts them by their size statistics.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.money import exact_mean, round_money

ColumnFn = Callable[[], Column]


@dataclass(frozen=True)
class LogicalTable:
    """A table of the model, with its primary key and a loader."""

    name: str
    key: tuple[str, ...]
    comment: str = ""
    max_rows: int | None = None  # a declared size bound makes the table broadcastable


@dataclass(frozen=True)
class Relationship:
    """Many-to-one link: ``child.foreign_key`` references ``parent``'s key."""

    name: str
    child: str
    foreign_key: str
    parent: str
    parent_key: str


@dataclass(frozen=True)
class Fact:
    name: str
    table: str
    expr: ColumnFn
    comment: str = ""


@dataclass(frozen=True)
class Dimension:
    name: str
    table: str
    expr: ColumnFn
    synonyms: tuple[str, ...] = ()
    comment: str = ""


@dataclass(frozen=True)
class Metric:
    """An aggregate owned by one table: ``agg`` is sum, count, avg, min or max."""

    name: str
    table: str
    agg: str
    expr: ColumnFn
    money: bool = False
    synonyms: tuple[str, ...] = ()
    comment: str = ""


@dataclass(frozen=True)
class Filter:
    """A predicate on the columns of one table of the model."""

    table: str
    predicate: ColumnFn
    label: str = ""


_AGGS = ("sum", "count", "avg", "min", "max")


def _all_of(table: str, filters: Sequence[Filter]) -> Filter:
    """One filter that holds when every filter of ``filters`` (all on ``table``) holds."""

    def predicate() -> Column:
        cond = filters[0].predicate()
        for f in filters[1:]:
            cond = cond & f.predicate()
        return cond

    return Filter(table, predicate, " and ".join(f.label for f in filters))


def _state_names(m: Metric) -> list[str]:
    if m.agg == "avg":
        return [f"_s_{m.name}", f"_c_{m.name}"]
    return [f"_{m.agg[0]}_{m.name}"]


def _initial_states(m: Metric, arg: str) -> list[Column]:
    a = F.col(arg)
    if m.agg == "sum":
        return [F.sum(a).alias(f"_s_{m.name}")]
    if m.agg == "count":
        return [F.count(a).alias(f"_c_{m.name}")]
    if m.agg == "avg":
        return [F.sum(a).alias(f"_s_{m.name}"), F.count(a).alias(f"_c_{m.name}")]
    if m.agg == "min":
        return [F.min(a).alias(f"_m_{m.name}")]
    return [F.max(a).alias(f"_m_{m.name}")]


def _combine_states(m: Metric) -> list[Column]:
    if m.agg in ("sum",):
        return [F.sum(f"_s_{m.name}").alias(f"_s_{m.name}")]
    if m.agg == "count":
        return [F.sum(f"_c_{m.name}").alias(f"_c_{m.name}")]
    if m.agg == "avg":
        return [
            F.sum(f"_s_{m.name}").alias(f"_s_{m.name}"),
            F.sum(f"_c_{m.name}").alias(f"_c_{m.name}"),
        ]
    if m.agg == "min":
        return [F.min(f"_m_{m.name}").alias(f"_m_{m.name}")]
    return [F.max(f"_m_{m.name}").alias(f"_m_{m.name}")]


class SemanticModel:
    """Tables, relationships, facts, dimensions and metrics over DataFrames.

    ``frames`` maps each logical table name to its DataFrame (read lazily by
    the caller).  Names of dimensions and metrics are case-insensitive and
    synonyms resolve to the canonical name.
    """

    def __init__(
        self,
        tables: Sequence[LogicalTable],
        frames: dict[str, DataFrame],
        relationships: Sequence[Relationship] = (),
        facts: Sequence[Fact] = (),
        dimensions: Sequence[Dimension] = (),
        metrics: Sequence[Metric] = (),
    ):
        self.tables = {t.name: t for t in tables}
        self.frames = dict(frames)
        self.relationships = list(relationships)
        self.facts = {f.name: f for f in facts}
        self.dimensions = {d.name: d for d in dimensions}
        self.metrics = {m.name: m for m in metrics}
        self._names: dict[str, tuple[str, str]] = {}
        for kind, items in (("fact", facts), ("dimension", dimensions), ("metric", metrics)):
            for it in items:
                for alias in (it.name, *getattr(it, "synonyms", ())):
                    k = alias.strip().lower()
                    if k in self._names and self._names[k] != (kind, it.name):
                        raise ValueError(f"name {alias!r} is ambiguous")
                    self._names[k] = (kind, it.name)
        self._validate()

    # ----------------------------------------------------------- structure
    def _validate(self) -> None:
        for t in self.tables:
            if t not in self.frames:
                raise ValueError(f"no DataFrame for table {t}")
        for r in self.relationships:
            if r.child not in self.tables or r.parent not in self.tables:
                raise ValueError(f"relationship {r.name} names an unknown table")
        for item in (*self.facts.values(), *self.dimensions.values(), *self.metrics.values()):
            if item.table not in self.tables:
                raise ValueError(f"{item.name} belongs to unknown table {item.table}")
        for m in self.metrics.values():
            if m.agg not in _AGGS:
                raise ValueError(f"metric {m.name}: unknown aggregate {m.agg}")
        for t in self.tables:  # no cycles: walking up must terminate
            self.ancestors(t)

    def parents_of(self, table: str) -> list[Relationship]:
        return [r for r in self.relationships if r.child == table]

    def ancestors(self, table: str) -> list[Relationship]:
        """Relationships from ``table`` upward, nearest first (a single chain)."""
        path: list[Relationship] = []
        seen = {table}
        cur = table
        while True:
            ups = self.parents_of(cur)
            if not ups:
                return path
            if len(ups) > 1:
                raise ValueError(f"table {cur} has several parents; join paths are ambiguous")
            r = ups[0]
            if r.parent in seen:
                raise ValueError(f"relationship cycle through {r.parent}")
            seen.add(r.parent)
            path.append(r)
            cur = r.parent

    def descendant_path(self, table: str, ancestor: str) -> list[Relationship] | None:
        chain = self.ancestors(table)
        for i, r in enumerate(chain):
            if r.parent == ancestor:
                return chain[: i + 1]
        return None

    # --------------------------------------------------------------- names
    def resolve(self, name: str, kind: str | None = None) -> str:
        k = name.strip().lower()
        if k not in self._names:
            raise KeyError(f"unknown name {name!r}")
        found_kind, canonical = self._names[k]
        if kind and found_kind != kind:
            raise KeyError(f"{name!r} is a {found_kind}, not a {kind}")
        return canonical

    def dimension(self, name: str) -> Dimension:
        return self.dimensions[self.resolve(name, "dimension")]

    def metric(self, name: str) -> Metric:
        return self.metrics[self.resolve(name, "metric")]

    def fact(self, name: str) -> Fact:
        return self.facts[self.resolve(name, "fact")]

    def allowed_dimensions(self, metric: str) -> list[str]:
        m = self.metric(metric)
        tables = {m.table} | {r.parent for r in self.ancestors(m.table)}
        return [d.name for d in self.dimensions.values() if d.table in tables]

    # ----------------------------------------------------------- row level
    def _wide_parent(
        self, table: str, dims: Sequence[Dimension], filters: Sequence[Filter], how: str, salt: bool
    ) -> tuple[DataFrame, str, bool]:
        """``table`` with the dimensions of it and its ancestors, one row per key.

        Built from the top of the chain down, so each join attaches an already
        widened, smaller parent.  Returns the frame, its key column and whether
        a filter restricted it (then the child must join it with ``inner``).
        """
        from metricloom.operators.skew import salted_join

        t = self.tables[table]
        if len(t.key) != 1:
            raise ValueError(f"table {table} needs a single-column key to be a parent")
        df = self.frames[table]
        restricted = False
        for f in filters:
            if f.table == table:
                df = df.filter(f.predicate())
                restricted = True
        above = {r.parent for r in self.ancestors(table)}
        cols = [F.col(t.key[0]).alias(f"_k_{table}")] + [d.expr().alias(d.name) for d in dims if d.table == table]
        if any(d.table in above for d in dims) or any(f.table in above for f in filters):
            r = self.parents_of(table)[0]
            df = df.select(*cols, F.col(r.foreign_key).alias(f"_fk_{table}"))
            parent, pkey, p_restricted = self._wide_parent(r.parent, dims, filters, how, salt)
            join_how = "inner" if p_restricted else how
            restricted = restricted or p_restricted
            pt = self.tables[r.parent]
            if pt.max_rows is not None:
                # Small reference table: Spark broadcasts it by its size statistics.
                df = df.join(parent, df[f"_fk_{table}"] == parent[pkey], join_how)
            elif salt:
                df = salted_join(df, parent, f"_fk_{table}", pkey, join_how)
            else:
                df = df.join(parent, df[f"_fk_{table}"] == parent[pkey], join_how)
            df = df.drop(f"_fk_{table}", pkey)
        else:
            df = df.select(*cols)
        return df, f"_k_{table}", restricted

    def rows(
        self,
        table: str,
        columns: Sequence[Column | str] = (),
        dimensions: Sequence[str] = (),
        where: Iterable[Filter] = (),
        how: str = "left",
        salt: bool = True,
    ) -> DataFrame:
        """Unaggregated rows of ``table`` with the named dimensions attached.

        ``columns`` are kept from ``table`` itself (facts by name, or any
        Column).  With ``how='left'`` a missing or NULL parent makes the
        dimensions beyond it NULL and keeps the row; a filter on a parent
        drops the rows whose parent fails it.  Joins into large parents are
        salted on hot keys (``salt=True``).
        """
        from metricloom.operators.skew import salted_join

        dims = [self.dimension(d) for d in dimensions]
        chain = self.ancestors(table)
        reach = {table} | {r.parent for r in chain}
        filters = list(where)
        for item in (*dims, *filters):
            if item.table not in reach:
                raise ValueError(f"{item.table} is not reachable from {table}")
        base = self.frames[table]
        for f in filters:
            if f.table == table:
                base = base.filter(f.predicate())
        out_cols = []
        for c in columns:
            if isinstance(c, str) and self._names.get(c.strip().lower(), ("",))[0] == "fact":
                fct = self.fact(c)
                out_cols.append(fct.expr().alias(fct.name))
            else:
                out_cols.append(F.col(c) if isinstance(c, str) else c)
        own = [d.expr().alias(d.name) for d in dims if d.table == table]
        up_dims = [d for d in dims if d.table != table]
        up_filters = [f for f in filters if f.table != table]
        if not up_dims and not up_filters:
            return base.select(*out_cols, *own)
        r = chain[0]
        base = base.select(*out_cols, *own, F.col(r.foreign_key).alias("_fk_row"))
        parent, pkey, restricted = self._wide_parent(r.parent, up_dims, up_filters, how, salt)
        join_how = "inner" if restricted else how
        pt = self.tables[r.parent]
        if pt.max_rows is not None:
            joined = base.join(parent, base["_fk_row"] == parent[pkey], join_how)
        elif salt:
            joined = salted_join(base, parent, "_fk_row", pkey, join_how)
        else:
            joined = base.join(parent, base["_fk_row"] == parent[pkey], join_how)
        return joined.drop("_fk_row", pkey)

    # ------------------------------------------------------------ metrics
    def _split_filters(self, owner: str, filters: Sequence[Filter]):
        chain = self.ancestors(owner)
        up = {r.parent for r in chain}
        own, ancestor, descendant = [], [], []
        for f in filters:
            if f.table == owner:
                own.append(f)
            elif f.table in up:
                ancestor.append(f)
            elif self.descendant_path(f.table, owner) is not None:
                descendant.append(f)
            else:
                raise ValueError(f"filter on {f.table} is not related to {owner}")
        return own, ancestor, descendant

    def _semi_join_descendant(self, df: DataFrame, owner: str, f: Filter) -> DataFrame:
        """Keep owner rows referenced by at least one matching descendant row."""
        path = self.descendant_path(f.table, owner)
        keys = self.frames[f.table].filter(f.predicate()).select(F.col(path[0].foreign_key).alias("_sk")).distinct()
        for prev, r in zip(path, path[1:]):
            child = self.frames[r.child]
            keys = child.join(keys, child[prev.parent_key] == keys["_sk"], "left_semi").select(
                F.col(r.foreign_key).alias("_sk")
            ).distinct()
        owner_key = path[-1].parent_key
        return df.join(keys, df[owner_key] == keys["_sk"], "left_semi")

    def _aggregate_owner(
        self,
        owner: str,
        metrics: Sequence[Metric],
        dims: Sequence[Dimension],
        filters: Sequence[Filter],
        how: str,
    ) -> DataFrame:
        own_f, anc_f, desc_f = self._split_filters(owner, filters)
        chain = self.ancestors(owner)
        needed = {d.table for d in dims} | {f.table for f in anc_f}
        depth = 0
        for i, r in enumerate(chain):
            if r.parent in needed:
                depth = i + 1
        chain = chain[:depth]

        df = self.frames[owner]
        for f in own_f:
            df = df.filter(f.predicate())
        # Filters on one descendant table must hold for the same descendant row.
        by_table: dict[str, list[Filter]] = {}
        for f in desc_f:
            by_table.setdefault(f.table, []).append(f)
        for table, fs in by_table.items():
            df = self._semi_join_descendant(df, owner, _all_of(table, fs))

        args = [m.expr().alias(f"_a_{m.name}") for m in metrics]
        group = [d.name for d in dims if d.table == owner]
        sel = [d.expr().alias(d.name) for d in dims if d.table == owner] + args
        if chain:
            sel.append(F.col(chain[0].foreign_key).alias("_fk"))
        df = df.select(*sel)
        states = [s for m in metrics for s in _initial_states(m, f"_a_{m.name}")]
        keys = group + (["_fk"] if chain else [])
        df = df.groupBy(*keys).agg(*states)

        for i, r in enumerate(chain):
            pt = self.tables[r.parent]
            parent = self.frames[r.parent]
            pf = [f for f in anc_f if f.table == r.parent]
            for f in pf:
                parent = parent.filter(f.predicate())
            pdims = [d for d in dims if d.table == r.parent]
            psel = [F.col(r.parent_key).alias("_pk")] + [d.expr().alias(d.name) for d in pdims]
            nxt = chain[i + 1] if i + 1 < len(chain) else None
            if nxt is not None:
                psel.append(F.col(nxt.foreign_key).alias("_fk_next"))
            parent = parent.select(*psel)
            # A filter on the parent drops rows whose parent fails it, orphans included.
            join_how = "inner" if (how == "inner" or pf) else "left"
            df = df.join(parent, df["_fk"] == parent["_pk"], join_how).drop("_fk", "_pk")
            group = group + [d.name for d in pdims]
            if nxt is not None:
                df = df.withColumnRenamed("_fk_next", "_fk")
                if pt.max_rows is None:
                    # Reduce to one row per (dimensions, next key) before the next join.
                    df = df.groupBy(*group, "_fk").agg(*[s for m in metrics for s in _combine_states(m)])
        return df.groupBy(*group).agg(*[s for m in metrics for s in _combine_states(m)])

    def _finalize(self, m: Metric, round_to: int | None) -> Column:
        if m.agg == "count":
            return F.coalesce(F.col(f"_c_{m.name}"), F.lit(0)).cast("bigint").alias(m.name)
        if m.agg == "sum":
            c = F.col(f"_s_{m.name}")
            return (round_money(c, round_to) if (m.money and round_to is not None) else c).alias(m.name)
        if m.agg == "avg":
            s, n = F.col(f"_s_{m.name}"), F.col(f"_c_{m.name}")
            if m.money and round_to is not None:
                return exact_mean(s, n, round_to).alias(m.name)
            return F.when(n > 0, s / n).alias(m.name)
        return F.col(f"_m_{m.name}").alias(m.name)

    def query(
        self,
        metrics: Sequence[str],
        dimensions: Sequence[str] = (),
        where: Iterable[Filter] = (),
        order_by: Sequence[Column | str] = (),
        limit: int | None = None,
        how: str = "left",
        round_to: int | None = 2,
    ) -> DataFrame:
        """Metrics by dimensions, each metric at its own table's grain.

        ``how='left'`` keeps rows whose parent is missing in a NULL group, so
        adding a dimension never changes a total; ``how='inner'`` drops them.
        Money metrics are rounded half up to ``round_to`` places (exactly,
        once); ``round_to=None`` keeps exact sums and unrounded averages.
        Missing counts are 0; missing sums and averages are NULL.
        """
        if not metrics:
            raise ValueError("ask for at least one metric")
        ms = [self.metric(m) for m in metrics]
        if len({m.name for m in ms}) != len(ms):
            raise ValueError("a metric is named twice")
        dims = [self.dimension(d) for d in dimensions]
        if len({d.name for d in dims}) != len(dims):
            raise ValueError("a dimension is named twice")
        filters = list(where)
        for f in filters:
            if f.table not in self.tables:
                raise ValueError(f"filter on unknown table {f.table}")
        by_owner: dict[str, list[Metric]] = {}
        for m in ms:
            by_owner.setdefault(m.table, []).append(m)
        parts = []
        for owner, owned in by_owner.items():
            reach = {owner} | {r.parent for r in self.ancestors(owner)}
            for d in dims:
                if d.table not in reach:
                    raise ValueError(
                        f"dimension {d.name} is not on {owner} or a parent of it, so metric "
                        f"{owned[0].name} cannot be grouped by it; count distinct keys instead"
                    )
            parts.append(self._aggregate_owner(owner, owned, dims, filters, how))
        dim_names = [d.name for d in dims]
        if len(parts) == 1:
            combined = parts[0]
        else:
            # Union the per-table results and collapse on the dimensions: grouping
            # treats NULL dimension values as equal, so the combination is NULL-safe.
            combined = parts[0]
            for p in parts[1:]:
                combined = combined.unionByName(p, allowMissingColumns=True)
            state_cols = [s for m in ms for s in _state_names(m)]
            combined = combined.groupBy(*dim_names).agg(*[F.max(c).alias(c) for c in state_cols])
        out = combined.select(*dim_names, *[self._finalize(m, round_to) for m in ms])
        if order_by:
            out = out.orderBy(*order_by)
        if limit is not None:
            out = out.limit(limit)
        return out

    def count_distinct(
        self,
        table: str,
        dimensions: Sequence[str] = (),
        where: Iterable[Filter] = (),
        alias: str | None = None,
    ) -> DataFrame:
        """Distinct keys of ``table`` per dimension values of a descendant table.

        For example, distinct customers per order year: orders are reduced to
        distinct ``(dimensions, customer key)`` pairs (map-side), pairs whose
        customer does not exist are dropped by a semi-join, then counted.
        """
        dims = [self.dimension(d) for d in dimensions]
        key = self.tables[table].key[0]
        alias = alias or f"{table}_count"
        sources = {d.table for d in dims}
        if not dims:
            return self.query([m.name for m in self.metrics.values() if m.table == table and m.agg == "count"][:1], where=where)
        if len(sources) != 1:
            raise ValueError("count_distinct takes dimensions of one table")
        src = sources.pop()
        path = self.descendant_path(src, table) if src != table else []
        if path is None:
            raise ValueError(f"{src} is not below {table}")
        df = self.frames[src]
        for f in where:
            if f.table != src:
                raise ValueError("count_distinct filters must be on the dimension table")
            df = df.filter(f.predicate())
        if src == table:
            return df.groupBy(*[d.expr().alias(d.name) for d in dims]).agg(F.count_distinct(key).alias(alias))
        cur = df.select(*[d.expr().alias(d.name) for d in dims], F.col(path[0].foreign_key).alias("_dk")).distinct()
        for r in path[1:]:
            child = self.frames[r.child].select(
                F.col(self.tables[r.child].key[0]).alias("_ck"), F.col(r.foreign_key).alias("_up")
            )
            cur = cur.join(child, cur["_dk"] == child["_ck"], "inner").select(*[d.name for d in dims], F.col("_up").alias("_dk")).distinct()
        target = self.frames[table].select(F.col(key).alias("_tk"))
        cur = cur.join(target, cur["_dk"] == target["_tk"], "left_semi")
        return cur.groupBy(*[d.name for d in dims]).agg(F.count(F.lit(1)).alias(alias))

    def top(
        self,
        metric: str,
        dimensions: Sequence[str],
        n: int = 10,
        where: Iterable[Filter] = (),
        how: str = "left",
        round_to: int | None = 2,
    ) -> DataFrame:
        """The ``n`` dimension values with the greatest metric, with a ``rank``.

        Ranks by the exact metric, NULL last, ties by the dimension values
        ascending; ``n`` defaults to ten.
        """
        from metricloom.operators.topn import top_n

        m = self.metric(metric)
        exact = self.query([m.name], dimensions, where, how=how, round_to=None)
        dims = [self.dimension(d).name for d in dimensions]
        ranked = top_n(exact, [F.col(m.name).desc_nulls_last()] + [F.col(d).asc_nulls_last() for d in dims], n)
        if m.money and round_to is not None:
            ranked = ranked.withColumn(m.name, round_money(m.name, round_to))
        return ranked.select("rank", *dims, m.name)
