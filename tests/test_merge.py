"""Keyed merges: overwrite and keep policies, counts, version resolution, and their laws."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from driftsync.operators import diff, merge

SHAPE = "id int, name string, qty int"
DST = [(1, "a", 10), (2, "b", 20), (3, "c", 30), (5, "e", 50)]
SRC = [(1, "a", 10), (2, "B", 21), (3, None, 30), (4, "d", None)]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def counts(df):
    return dict(tuple(r) for r in df.collect())


def test_overwrite_keep_and_actions(spark):
    dst, src = spark.createDataFrame(DST, SHAPE), spark.createDataFrame(SRC, SHAPE)
    assert rows(merge.upsert(dst, src, ["id"])) == [(1, "a", 10), (2, "B", 21), (3, None, 30), (4, "d", None), (5, "e", 50)]
    assert rows(merge.insert_if_absent(dst, src, ["id"])) == [(1, "a", 10), (2, "b", 20), (3, "c", 30), (4, "d", None), (5, "e", 50)]
    assert counts(merge.action_counts(merge.merge_with_actions(dst, src, ["id"]))) == {
        "inserted": 1,
        "updated": 2,
        "unchanged": 1,
        "retained": 1,
    }
    keep = merge.merge_with_actions(dst, src, ["id"], policy=merge.KEEP)
    assert counts(merge.action_counts(keep)) == {"inserted": 1, "updated": 0, "unchanged": 3, "retained": 1}
    assert merge.affected_rows(merge.action_counts(merge.merge_with_actions(dst, src, ["id"]))).first()[0] == 5


def test_empty_sides(spark):
    dst, src = spark.createDataFrame(DST, SHAPE), spark.createDataFrame(SRC, SHAPE)
    empty = spark.createDataFrame([], SHAPE)
    assert rows(merge.upsert(dst, empty, ["id"])) == sorted(DST)
    assert rows(merge.upsert(empty, src, ["id"])) == sorted(SRC)
    assert counts(merge.action_counts(merge.merge_with_actions(empty, empty, ["id"]))) == dict.fromkeys(merge.ACTIONS, 0)


def test_null_keys_never_conflict(spark):
    dst = spark.createDataFrame([(1, "a", 1), (None, "x", 1)], SHAPE)
    src = spark.createDataFrame([(None, "x", 1), (None, "x", 1), (1, "z", 2)], SHAPE)
    assert rows(merge.upsert(dst, src, ["id"])) == sorted([(1, "z", 2), (None, "x", 1), (None, "x", 1), (None, "x", 1)], key=repr)
    c = counts(merge.action_counts(merge.merge_with_actions(dst, src, ["id"])))
    assert c == {"inserted": 2, "updated": 1, "unchanged": 0, "retained": 1}


def test_repeated_keys_resolve_by_order_then_columns(spark):
    shape = "k int, line int, ts int, batch int, v string"
    src = spark.createDataFrame(
        [(1, 1, 5, 1, "old"), (1, 1, 9, 1, "new"), (1, 1, 9, 1, "new"), (1, 1, 3, 7, "late"), (2, 1, 4, 1, "b"), (2, 1, 4, 2, "a"), (3, 1, 1, 1, None), (3, 1, 1, 1, "x")],
        shape,
    )
    latest = rows(merge.resolve_versions(src, ["k", "line"], ["ts", "batch"]))
    assert latest == [(1, 1, 9, 1, "new"), (2, 1, 4, 2, "a"), (3, 1, 1, 1, "x")]
    earliest = rows(merge.resolve_versions(src, ["k", "line"], ["ts", "batch"], latest=False))
    assert earliest == [(1, 1, 3, 7, "late"), (2, 1, 4, 1, "b"), (3, 1, 1, 1, None)]


def test_composite_key_and_reserved_word_column(spark):
    shape = "conv bigint, turn bigint, `order` string"
    dst = spark.createDataFrame([(1, 1, "a"), (1, 2, "b")], shape)
    src = spark.createDataFrame([(1, 2, "B"), (2, 1, "c")], shape)
    assert rows(merge.upsert(dst, src, ["conv", "turn"])) == [(1, 1, "a"), (1, 2, "B"), (2, 1, "c")]


def test_no_key_appends_everything(spark):
    dst, src = spark.createDataFrame(DST, SHAPE), spark.createDataFrame(SRC + SRC, SHAPE)
    assert merge.upsert(dst, src, []).count() == len(DST) + 2 * len(SRC)


def test_row_diff_examples(spark):
    shape = "k int, v string"
    src = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, ""), (4, "x"), (4, "x"), (5, "Q")], shape)
    dst = spark.createDataFrame([(1, "a"), (2, None), (3, None), (5, "q"), (9, "z")], shape)
    assert rows(diff.row_diff(src, dst)) == [(3, ""), (4, "x"), (5, "Q")]
    empty = spark.createDataFrame([], "a int, b string")
    assert diff.row_diff(src, empty).columns == ["a", "b"]
    assert diff.row_diff(src, empty).count() == 5
    assert diff.row_diff(src, src).count() == 0


keys = st.integers(min_value=0, max_value=6)
values = st.one_of(st.none(), st.sampled_from(["a", "b", "A", " a", ""]))
row_lists = st.lists(st.tuples(keys, values, st.one_of(st.none(), st.integers(0, 3))), max_size=12)


@settings(max_examples=25, deadline=None)
@given(dst_rows=row_lists, src_rows=row_lists)
def test_upsert_laws(spark, dst_rows, src_rows):
    # Destination keys are unique, as in a keyed table.
    dst_rows = list({r[0]: r for r in dst_rows}.values())
    dst, src = spark.createDataFrame(dst_rows, SHAPE), spark.createDataFrame(src_rows, SHAPE)
    once = merge.upsert(dst, src, ["id"], order_by=["qty"])
    twice = merge.upsert(once, src, ["id"], order_by=["qty"])
    assert rows(once) == rows(twice)
    resolved = merge.resolve_versions(src, ["id"], ["qty"])
    assert diff.row_diff(resolved, once).count() == 0
    assert once.count() == len({r[0] for r in dst_rows} | {r[0] for r in src_rows})
    c = counts(merge.action_counts(merge.merge_with_actions(dst, src, ["id"], order_by=["qty"])))
    assert sum(c.values()) == once.count()


def test_rows_sharing_a_destination_key_all_meet_the_source_row(spark):
    dst = spark.createDataFrame([(7, "old", i) for i in range(60)] + [(8, "h", 1), (None, "n", 2)], SHAPE)
    src = spark.createDataFrame([(7, "new", 0), (7, "new", 0), (9, "i", 3)], SHAPE)
    merged = merge.merge_with_actions(dst, src, ["id"])
    assert counts(merge.action_counts(merged)) == {"inserted": 1, "updated": 60, "unchanged": 0, "retained": 2}
    assert rows(merge.upsert(dst, src, ["id"])) == sorted([(7, "new", 0)] * 60 + [(8, "h", 1), (None, "n", 2), (9, "i", 3)], key=repr)


def test_overwrite_scans_and_shuffles_each_side_once(spark, scratch):
    sides = []
    for name, data in (("dst", DST), ("src", SRC)):
        spark.createDataFrame(data, SHAPE).write.parquet(f"{scratch}/{name}")
        sides.append(spark.read.parquet(f"{scratch}/{name}"))
    plan = merge.upsert(*sides, ["id"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2 and plan.count("Exchange hashpartitioning") == 2


def test_upsert_of_a_list_of_rows(spark):
    dst = spark.createDataFrame(DST, SHAPE)
    assert rows(merge.upsert_rows(dst, [(1, "A", 1), (6, "f", None)], ["id"])) == sorted([(1, "A", 1), *DST[1:], (6, "f", None)])
