"""Differences between consecutive keyed snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_text(c: Column, dtype: T.DataType) -> Column:
    """Integers in decimal, booleans 'true'/'false', lists as compact JSON, NULL as NULL."""
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.when(c.isNotNull(), F.to_json(c))
    return c.cast("string")


def snapshot_diff(
    snaps: DataFrame,
    scope: str,
    snapshot: str,
    taken_at: str,
    key: str,
    fields: Sequence[str],
) -> DataFrame:
    """Compare each snapshot of a scope with the previous one of that scope (by taken_at, then
    snapshot id): rows (scope, snapshot, taken_at, key, change, field, old_value, new_value).

    The predecessor is found on the table of snapshot heads (one row per snapshot), so the window
    never sees the snapshot rows themselves.
    """
    snaps = snaps.dropDuplicates([snapshot, key])
    heads = snaps.select(scope, snapshot, taken_at).distinct()
    w = Window.partitionBy(scope).orderBy(taken_at, snapshot)
    pairs = heads.withColumn("__prev", F.lag(snapshot).over(w)).where(F.col("__prev").isNotNull())
    p = pairs.select(
        F.col(scope).alias("p_scope"), F.col(snapshot).alias("p_new"), F.col(taken_at).alias("p_at"), "__prev"
    )
    new = snaps.join(p, (F.col(scope) == F.col("p_scope")) & (F.col(snapshot) == F.col("p_new")))
    old = snaps.join(p, (F.col(scope) == F.col("p_scope")) & (F.col(snapshot) == F.col("__prev")))
    n = new.select("p_scope", "p_new", "p_at", key, *[F.col(f).alias(f"n_{f}") for f in fields], F.lit(True).alias("n_in"))
    o = old.select("p_scope", "p_new", "p_at", key, *[F.col(f).alias(f"o_{f}") for f in fields], F.lit(True).alias("o_in"))
    j = n.join(o, ["p_scope", "p_new", "p_at", key], "full_outer")
    types = {f.name: f.dataType for f in snaps.schema.fields}
    changes = F.array(*[
        F.struct(
            F.lit(f).alias("field"),
            as_text(F.col(f"o_{f}"), types[f]).alias("old_value"),
            as_text(F.col(f"n_{f}"), types[f]).alias("new_value"),
            (~F.col(f"o_{f}").eqNullSafe(F.col(f"n_{f}"))).alias("changed"),
        )
        for f in fields
    ])
    none = F.array(F.struct(
        F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("old_value"),
        F.lit(None).cast("string").alias("new_value"), F.lit(True).alias("changed"),
    ))
    kind = F.when(F.col("o_in").isNull(), "added").when(F.col("n_in").isNull(), "removed").otherwise("changed")
    rows = j.select(
        "p_scope", "p_new", "p_at", key, kind.alias("change"),
        F.when(kind == "changed", changes).otherwise(none).alias("__c"),
    )
    out = rows.select("p_scope", "p_new", "p_at", key, "change", F.explode("__c").alias("c")).where("c.changed")
    return out.select(
        F.col("p_scope").alias(scope), F.col("p_new").alias(snapshot), F.col("p_at").alias(taken_at),
        F.col(key), "change", "c.field", "c.old_value", "c.new_value",
    )
