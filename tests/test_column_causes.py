"""Causes of column drift against brute force: the unmoved set, renames, and whole tables."""

from __future__ import annotations

import itertools
import random

import pytest

from driftsync.jobs import catalog
from driftsync.operators import columns
from driftsync.sources.tables import read_table
from tests.conftest import data_dir

SHAPE = "table_schema string, table_name string, column_name string, ordinal_position int, column_type string, column_key string, column_default string"


def test_the_unmoved_set_is_the_longest_and_earliest(spark):
    rng, expected = random.Random(4), {}
    for _ in range(300):
        places = tuple(rng.sample(range(12), rng.randrange(8)))
        runs = [c for n in range(len(places) + 1) for c in itertools.combinations(range(len(places)), n) if all(places[a] < places[b] for a, b in itertools.pairwise(c))]
        still = min(runs, key=lambda c: (-len(c), c))
        expected[places] = [k not in still for k in range(len(places))]
    found = spark.createDataFrame([(list(p),) for p in expected], "places array<int>").select("places", columns.moved("places").alias("moved")).collect()
    assert {tuple(r.places): r.moved for r in found} == expected


def pairings(scores, taken=()):
    """Every way to pair rows with columns, as one column or None per row."""
    if len(taken) == len(scores):
        yield taken
        return
    for j, score in enumerate(scores[len(taken)]):
        if score and j not in taken:
            yield from pairings(scores, (*taken, j))
    yield from pairings(scores, (*taken, None))


def test_pairs_have_the_greatest_total_and_the_earliest_columns():
    rng = random.Random(5)
    for _ in range(300):
        n, m = rng.randrange(1, 5), rng.randrange(1, 5)
        scores = [[rng.choice([0, 0, 1, 2, 2, 3, 5]) for _ in range(m)] for _ in range(n)]

        def order(pairs):
            total = sum(scores[i][j] for i, j in enumerate(pairs) if j is not None)
            return -total, [m if j is None else j for j in pairs]

        assert tuple(columns.best_pairs(scores)) == min(pairings(scores), key=order)


def test_one_inserted_or_exchanged_column_is_one_finding(spark):
    def table(name, names, **types):
        return [("s", name, c, k, types.get(c, "int"), "", None) for k, c in enumerate(names, 1)]

    src = table("inserted", "abxcd") + table("swapped", "abcd") + table("changed", "abc", b="text") + table("both", "ab", b="text")
    dst = table("inserted", "abcd") + table("swapped", "acbd") + table("changed", "abce") + table("both", "ba") + table("other", "a")
    found = columns.aligned_drift(spark.createDataFrame(src, SHAPE), spark.createDataFrame(dst, SHAPE)).collect()
    assert sorted(tuple(r)[1:] for r in found) == [
        ("both", "b", "changed"), ("both", "b", "moved"), ("changed", "b", "changed"), ("changed", "e", "extra"), ("inserted", "x", "missing"), ("swapped", "c", "moved"),
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_findings_of_whole_catalogs_add_up(spark, folder):
    root = data_dir(folder)
    found = catalog.column_drift_aligned(spark, root).toPandas()
    drifted = {tuple(r) for r in catalog.column_drift_exact(spark, root).select("table_schema", "table_name", "column_name").collect()}
    reported = {tuple(r) for r in found[found["finding"] != "extra"].iloc[:, :3].itertuples(index=False)}
    # Every column reported also drifts when columns are compared by attributes, position included, or has moved.
    moved = {tuple(r) for r in found[found["finding"] == "moved"].iloc[:, :3].itertuples(index=False)}
    assert reported - moved <= drifted and len(found) and not found.duplicated().any()


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_renames_equal_brute_force_on_the_later_catalogs(spark, folder):
    root = data_dir(folder)
    rows = [r.asDict() for r in read_table(spark, root, "column_catalog_later").collect()]
    found = {tuple(r) for r in catalog.column_renames(spark, root).collect()}
    expected, tables = set(), {}
    for r in rows:
        tables.setdefault((r["table_schema"], r["table_name"]), {"source": [], "dest": []})[r["server"]].append(r)
    for (schema, name), sides in tables.items():
        if not sides["source"] or not sides["dest"]:
            continue
        names = {side: {r["column_name"] for r in listed} for side, listed in sides.items()}
        src, dst = (
            sorted((r for r in sides[a] if r["column_name"] not in names[b]), key=lambda r: (r["ordinal_position"], r["column_name"]))
            for a, b in (("source", "dest"), ("dest", "source"))
        )

        def score(a, b):
            same_name = a["column_name"].lower() == b["column_name"].lower()
            if not same_name and a["column_type"] != b["column_type"]:
                return 0
            return same_name + sum(a[c] == b[c] for c in ("ordinal_position", "column_type", "column_key", "column_default"))

        scores = [[score(a, b) for b in dst] for a in src]
        if not src or not dst:
            continue
        best = min(pairings(scores), key=lambda p: (-sum(scores[i][j] for i, j in enumerate(p) if j is not None), [len(dst) if j is None else j for j in p]))
        expected |= {(schema, name, src[i]["column_name"], dst[j]["column_name"], scores[i][j]) for i, j in enumerate(best) if j is not None}
    assert found == expected and (found or folder == "odd")
