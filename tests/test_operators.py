"""Conforming, merging and numbering on small hand-made batches, including odd rows."""

from pyspark.sql import functions as F

from syncsmith.operators.conform import CUSTOMERS, SERVICES, cleanse, coalesce_duplicate_columns, canonicalize_columns, load_keys
from syncsmith.operators.merge import dedupe_last_wins, insert_if_absent, merge_with_ids, number_rows, upsert_merge


def test_synonyms_collapse_to_rightmost_non_null(spark):
    df = spark.createDataFrame([(1, 5, None), (2, 5, 7), (3, None, None)], "seq int, km int, kms int")
    out = coalesce_duplicate_columns(canonicalize_columns(df, SERVICES.synonyms))
    assert out.columns == ["seq", "kms"]
    assert [r.kms for r in out.orderBy("seq").collect()] == [5, 7, None]


def test_empty_string_is_a_value_when_collapsing(spark):
    df = spark.createDataFrame([(1, "x", "")], "seq int, servicer_to_performe string, service_to_perform string")
    out = coalesce_duplicate_columns(canonicalize_columns(df, SERVICES.synonyms))
    assert out.first().service_to_perform == ""


def test_date_rule_applies_by_name(spark):
    df = spark.createDataFrame([("", "", "", "")], "updated_by string, timestamp_hex string, name string, birth_date string")
    row = cleanse(df, CUSTOMERS).first()
    assert (row.updated_by, row.timestamp_hex, row.name, row.birth_date) == (None, "", "", None)


def test_customers_fall_back_to_natural_key_and_drop_source_id():
    keys, drop = load_keys(["id", "idAgency", "ndClientDMS"], None, CUSTOMERS)
    assert keys == ["idAgency", "ndClientDMS"] and drop == ["id"]


def test_dedupe_keeps_last_in_order_and_null_keys_group(spark):
    df = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (1, None, 3), (None, "n1", 4), (None, "n2", 5)], "k int, v string, seq int")
    out = {r.k: r.v for r in dedupe_last_wins(df, ["k"]).collect()}
    assert out == {1: None, 2: "b", None: "n2"}


def test_dedupe_without_keys_is_identity(spark):
    df = spark.createDataFrame([(1, 1), (1, 1)], "k int, seq int")
    assert dedupe_last_wins(df, []).count() == 2


def test_upsert_overwrites_with_null_and_keeps_target_only_columns(spark):
    target = spark.createDataFrame([(1, "a", "x")], "k int, v string, w string")
    batch = spark.createDataFrame([(1, None), (2, "b")], "k int, v string")
    rows = sorted(tuple(r) for r in upsert_merge(target, batch, ["k"]).collect())
    assert rows == [(1, None, "x"), (2, "b", None)]


def test_upsert_is_idempotent_and_null_keys_match(spark):
    target = spark.createDataFrame([(None, "a"), (1, "b")], "k int, v string")
    batch = spark.createDataFrame([(None, "z")], "k int, v string")
    once = upsert_merge(target, batch, ["k"])
    twice = upsert_merge(once, batch, ["k"])
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert once.count() == 2


def test_insert_if_absent_never_changes_existing_rows(spark):
    target = spark.createDataFrame([(1, "a"), (None, None)], "k int, v string")
    batch = spark.createDataFrame([(1, "a"), (1, "b"), (None, None), (1, "b")], "k int, v string")
    out = insert_if_absent(target, batch)
    assert sorted(map(tuple, out.collect()), key=str) == sorted([(1, "a"), (None, None), (1, "b")], key=str)
    assert insert_if_absent(out, batch).count() == out.count()


def test_number_rows_is_dense_and_ignores_partitioning(spark):
    df = spark.range(0, 1000).select(F.col("id").alias("k")).repartition(7)
    ids = [r.i for r in number_rows(df, "i", 10, ["k"]).orderBy("k").collect()]
    assert ids == list(range(11, 1011))


def test_ids_survive_merges_and_new_ids_are_larger(spark):
    b1 = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    empty = spark.createDataFrame([], "id bigint, k int, v string")
    t1 = merge_with_ids(empty, b1, ["k"]).checkpoint()
    b2 = spark.createDataFrame([(2, "B"), (3, "c")], "k int, v string")
    t2 = merge_with_ids(t1, b2, ["k"])
    first = {r.k: r.id for r in t1.collect()}
    second = {r.k: (r.id, r.v) for r in t2.collect()}
    assert second[1][0] == first[1] and second[2] == (first[2], "B")
    assert second[3][0] > max(first.values())
    assert len({v[0] for v in second.values()}) == 3
