"""Keyed reduction and merges.

A merge never updates in place: it computes the new table lazily and the caller publishes it to a
new location (see ``syncsmith.sources.warehouse``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ORDERABLE = (
    T.NumericType, T.StringType, T.BooleanType, T.DateType, T.TimestampType,
    T.TimestampNTZType, T.BinaryType,
)


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def dedupe_last_wins(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("seq",)) -> DataFrame:
    """Keep the whole last row per key, NULL keys forming one group.

    "Last" is the largest ``order_by``; remaining ties are broken on the other columns so reruns
    agree. The rank filter is planned with a partial ``WindowGroupLimit`` before the shuffle, so
    a hot key is reduced to one row per map task before it moves.
    """
    if not keys:
        return df
    others = [
        f.name for f in df.schema.fields
        if f.name not in keys and f.name not in order_by and isinstance(f.dataType, _ORDERABLE)
    ]
    order = [_q(c).desc_nulls_last() for c in order_by] + [_q(c).desc_nulls_last() for c in others]
    w = Window.partitionBy(*[_q(k) for k in keys]).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).where("__rank = 1").drop("__rank")


def key_condition(left: str, right: str, keys: Sequence[str], null_safe: bool = True) -> Column:
    def eq(k: str) -> Column:
        lc, rc = F.col(f"{left}.`{k}`"), F.col(f"{right}.`{k}`")
        return lc.eqNullSafe(rc) if null_safe else lc == rc

    return reduce(lambda a, b: a & b, [eq(k) for k in keys])


def upsert_merge(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    null_safe: bool = True,
    batch_keys_in_target: bool = False,
) -> DataFrame:
    """Insert new keys; on a match overwrite every batch column, NULLs included; keep the rest.

    Columns: the target's in order, then batch columns the target lacks (matched ignoring case).
    The batch must hold one row per key (see ``dedupe_last_wins``). A presence marker decides each
    column, never ``coalesce(batch, target)``. The plan is one full outer join on the key; when the
    caller knows every batch key is already in the target it is a left join instead, which lets
    the optimizer broadcast a small batch and stream the target without shuffling it.
    """
    if not keys:
        return target.unionByName(batch, allowMissingColumns=True)
    t_fields = {f.name.lower(): f for f in target.schema.fields}
    b_names = {c.lower(): c for c in batch.columns}
    t = target.alias("t")
    b = batch.withColumn("__in_b", F.lit(True)).alias("b")
    how = "left" if batch_keys_in_target else "full_outer"
    joined = t.join(b, key_condition("t", "b", keys, null_safe), how)
    in_b = F.col("b.__in_b").isNotNull()
    out = []
    for f in target.schema.fields:
        name = f.name
        tc = F.col(f"t.`{name}`")
        if name.lower() in b_names:
            bc = F.col(f"b.`{b_names[name.lower()]}`").cast(f.dataType)
            out.append(F.when(in_b, bc).otherwise(tc).alias(name))
        else:
            out.append(tc.alias(name))
    for c in batch.columns:
        if c.lower() not in t_fields:
            out.append(F.col(f"b.`{c}`").alias(c))
    return joined.select(*out)


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Add only unseen keys; existing rows never change. With no keys every column is the key
    (whole rows compared, NULL equal to NULL) and repeated batch rows are added once."""
    if not keys:
        return target.unionByName(batch.select(*target.columns).subtract(target))
    fresh = batch.alias("b").join(target.alias("t"), key_condition("b", "t", keys), "left_anti")
    return target.unionByName(fresh, allowMissingColumns=True)


def number_rows(df: DataFrame, id_col: str, start: Column | int, order_cols: Sequence[str] = ()) -> DataFrame:
    """Give each row a distinct id ``start + 1, start + 2, ...``, in ``order_cols`` order.

    Distributed numbering without a single-task window: rows are range-partitioned (and sorted)
    on ``order_cols``, checkpointed so that counting and numbering see the same partitions, then
    each partition's offset comes from a table of per-partition counts, which is bounded by the
    partition count and so safe to broadcast.
    """
    ranged = df
    if order_cols:
        ranged = df.repartitionByRange(*[_q(c) for c in order_cols]).sortWithinPartitions(
            *[_q(c) for c in order_cols]
        )
    ranged = ranged.checkpoint(eager=True)
    tagged = ranged.withColumn("__pid", F.spark_partition_id()).withColumn(
        "__row", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__off"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = tagged.join(F.broadcast(offsets), "__pid").withColumn(
        id_col, (start_col + F.col("__off") + F.col("__row") + 1).cast("bigint")
    )
    return numbered.drop("__pid", "__row", "__off")


def merge_with_ids(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], id_col: str = "id"
) -> DataFrame:
    """``upsert_merge`` for a table with a generated id: matched keys keep their id, new keys get
    ids above every id already present, numbered in key order.

    The batch is split by two key-only scans of the target (column pruning reads just the key
    columns). Matched rows update the target through a left join; only the new rows are
    materialised for numbering, so an incremental load never rewrites the target twice.
    """
    if not keys:
        raise ValueError("a generated id needs a key to carry it across loads")
    base = target.agg(F.coalesce(F.max(_q(id_col)), F.lit(0)).alias("m")).first()["m"]
    t_keys = target.select(*[_q(k) for k in keys]).alias("t")
    b = batch.drop(id_col).alias("b")
    cond = key_condition("b", "t", keys)
    matched = b.join(t_keys, cond, "left_semi")
    fresh = b.join(t_keys, cond, "left_anti")
    updated = upsert_merge(target, matched, keys, batch_keys_in_target=True)
    numbered = number_rows(fresh, id_col, base, keys)
    return updated.unionByName(numbered, allowMissingColumns=True)
