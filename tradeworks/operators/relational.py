"""Relational kernels: pick-one-per-group, join-update, upsert, child-set replace.

These carry the semantics the repair jobs need and Spark does not give
directly: a join-update that keeps the row count and picks one deterministic
source row per key, a gate that is evaluated on the old values, and upserts
over Parquet tables that have no MERGE.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                    columns: Sequence[str], largest: bool = False) -> DataFrame:
    """One row per ``keys``: ``columns`` of the row with the least (or greatest) ``order``.

    Written as a min/max over a struct, so it is a partial-then-final
    aggregate: every task pre-reduces its rows before the shuffle, and a hot
    key sends one row per task instead of all its rows to one place.  The
    order should end in a unique column so ties are deterministic.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    packed = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order_cols)],
                      *[F.col(c) for c in columns])
    agg = F.max(packed) if largest else F.min(packed)
    return df.groupBy(*keys).agg(agg.alias("__pick")) \
             .select(*keys, *[F.col(f"__pick.{c}").alias(c) for c in columns])


def src(name: str) -> Column:
    """Reference a source column inside ``update_from`` assignments and gates."""
    return F.col(f"__src_{name}")


def matched() -> Column:
    """True on target rows that found a source row inside ``update_from``."""
    return F.col("__src__matched")


def update_from(target: DataFrame, source: DataFrame, on: Sequence[str] | Mapping[str, str],
                assigns: Mapping[str, Column], gate: Column | None = None) -> DataFrame:
    """Join-update: set ``assigns`` on target rows that match ``source`` and pass ``gate``.

    ``source`` must hold at most one row per join key (pick one first with
    :func:`first_per_group`).  ``on`` maps target columns to source columns.
    Assignments and the gate see old target values by name and source values
    through :func:`src`.  Rows without a match, rows failing the gate and NULL
    keys keep their values; the row count and column order never change.
    """
    pairs = dict(on) if isinstance(on, Mapping) else {k: k for k in on}
    renamed = source.select(*[F.col(c).alias(f"__src_{c}") for c in source.columns]) \
                    .withColumn("__src__matched", F.lit(True))
    cond = None
    for t, s in pairs.items():
        term = target[t] == renamed[f"__src_{s}"]
        cond = term if cond is None else cond & term
    joined = target.join(renamed, cond, "left")
    fire = F.coalesce(matched(), F.lit(False))
    if gate is not None:
        fire = fire & F.coalesce(gate, F.lit(False))
    out = [F.when(fire, assigns[c]).otherwise(target[c]).alias(c) if c in assigns else target[c]
           for c in target.columns]
    return joined.select(*out)


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert rows of ``changes`` with new keys and replace rows whose key exists.

    ``changes`` must have one row per key.  Columns missing from ``changes``
    keep the target's value on update and are NULL on insert.  Adds
    ``__action`` ('insert', 'update' or 'keep').
    """
    keys = list(keys)
    t = target.withColumn("__in_t", F.lit(True))
    c = changes.select(*keys, *[F.col(x).alias(f"__new_{x}") for x in changes.columns
                                if x not in keys]).withColumn("__in_c", F.lit(True))
    j = t.join(c, keys, "full_outer")
    cols = []
    for x in target.columns:
        if x in keys:
            cols.append(F.col(x))
        elif x in changes.columns:
            cols.append(F.when(F.col("__in_c"), F.col(f"__new_{x}")).otherwise(F.col(x)).alias(x))
        else:
            cols.append(F.col(x))
    action = F.when(F.col("__in_t").isNull(), "insert") \
              .when(F.col("__in_c").isNotNull(), "update").otherwise("keep")
    return j.select(*cols, action.alias("__action"))


def replace_children(children: DataFrame, new_children: DataFrame, parent_key: str,
                     replaced_parents: DataFrame | None = None) -> DataFrame:
    """Replace the whole child set of every changed parent.

    Parents listed in ``replaced_parents`` (default: the parents present in
    ``new_children``) lose all their old children and get the new ones, an
    empty set included; other parents keep theirs.
    """
    if replaced_parents is None:
        replaced_parents = new_children.select(parent_key)
    parents = replaced_parents.select(parent_key).dropDuplicates()
    kept = children.join(parents, parent_key, "left_anti").select(*children.columns)
    return kept.unionByName(new_children.select(*children.columns))


def cascade_delete(parents: DataFrame, doomed: DataFrame, key: str,
                   children: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Drop doomed parents and every child row pointing at them; other rows stay."""
    ids = doomed.select(key).dropDuplicates()
    out = {"__parents": parents.join(ids, key, "left_anti").select(*parents.columns)}
    for name, child in children.items():
        out[name] = child.join(ids, key, "left_anti").select(*child.columns)
    return out
