"""Column drift told by its causes: inserted, dropped, moved, changed and renamed columns.

Both searches look at one table's columns at a time, so tables are independent
and spread over tasks.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftsync.operators.diff import NAME_COLUMNS, PAIR


def moved(places: str) -> Column:
    """For each of the distinct numbers in the array ``places``, whether it lies outside the longest increasing subsequence.

    Of several longest ones, the one with the earliest elements counts.  Going
    back from the end, each element learns how long a subsequence can be that
    starts with it; going forward, the first one that is long enough is taken.
    """
    longer = "coalesce(array_max(transform(filter(s, e -> e.place > p), e -> e.length)), 0)"
    from_here = f"""aggregate(reverse({places}), cast(array() AS array<struct<place: int, length: int>>),
        (s, p) -> concat(array(struct(p AS place, 1 + {longer} AS length)), s))"""
    taken = "e.length = s.wanted AND e.place > s.last"
    walk = f"""aggregate(steps, struct(coalesce(array_max(steps.length), 0) AS wanted, -1 AS last, cast(array() AS array<boolean>) AS moved),
        (s, e) -> struct(if({taken}, s.wanted - 1, s.wanted) AS wanted, if({taken}, e.place, s.last) AS last, concat(s.moved, array(NOT ({taken}))) AS moved),
        s -> s.moved)"""
    return F.expr(f"transform(array({from_here}), steps -> {walk})[0]")


def _ranked(columns: DataFrame, name: str) -> DataFrame:
    """Distinct columns with their rank within the table, by position, then name."""
    order = Window.partitionBy(*PAIR).orderBy("ordinal_position", "column_name")
    attributes = F.struct("column_type", "column_key", "column_default").alias(f"_{name}")
    distinct = columns.select(*NAME_COLUMNS, "ordinal_position", "column_type", "column_key", "column_default").distinct()
    return distinct.select(*NAME_COLUMNS, F.row_number().over(order).alias(f"_{name}_rank"), attributes)


def aligned_drift(src_columns: DataFrame, dst_columns: DataFrame) -> DataFrame:
    """(table_schema, table_name, column_name, finding): what became of the columns of tables that ``src_columns`` lists.

    ``missing`` and ``extra`` columns have no column of the same name on the
    other side.  ``changed`` ones differ in type, key or default.  ``moved``
    ones lie outside the longest run of columns in the same order on both sides,
    so an inserted column moves no other.
    """
    known = dst_columns.join(src_columns.select(*PAIR).distinct(), PAIR, "left_semi")
    both = _ranked(src_columns, "s").join(_ranked(known, "d"), NAME_COLUMNS, "full")
    single = F.when(F.col("_d_rank").isNull(), "missing").when(F.col("_s_rank").isNull(), "extra").when(~F.col("_s").eqNullSafe(F.col("_d")), "changed")
    found = both.select(*NAME_COLUMNS, single.alias("finding")).where("finding IS NOT NULL")
    in_order = F.sort_array(F.collect_list(F.struct("_s_rank", "_d_rank", "column_name"))).alias("_columns")
    tables = both.where("_s_rank IS NOT NULL AND _d_rank IS NOT NULL").groupBy(*PAIR).agg(in_order)
    marked = tables.select(*PAIR, F.explode(F.arrays_zip(F.col("_columns.column_name").alias("name"), moved("_columns._d_rank").alias("moved"))).alias("_c"))
    return found.unionByName(marked.where("_c.moved").select(*PAIR, F.col("_c.name").alias("column_name"), F.lit("moved").alias("finding")))


def best_pairs(scores: list[list[int]]) -> list[int | None]:
    """For each row, its column in the pairing with the greatest total score; 0 means that the two may not pair.

    Of equal totals, the first row gets the earliest column possible, then the
    second, and so on.  One exact whole-number weight per pair says all that:
    the score in its highest digits, then one digit per row.
    """
    n, m = len(scores), len(scores[0]) if scores else 0
    base = m + 1
    weights = [[s * base**n + (m - j) * base ** (n - 1 - i) if s else 0 for j, s in enumerate(row)] + [0] * n for i, row in enumerate(scores)]
    row_price, column_price = [max(row) for row in weights], [0] * (m + n)
    owner: list[int | None] = [None] * (m + n)  # columns from m on stand for no partner
    for start in range(n):
        # Grow a tree of tight pairs from the free row until it reaches a free column, lowering prices as needed.
        rows, reached, slack = [start], {}, {}
        while True:
            row = rows[-1]
            for j in range(m + n):
                if j not in reached:
                    gap = row_price[row] + column_price[j] - weights[row][j]
                    if j not in slack or gap < slack[j][0]:
                        slack[j] = (gap, row)
            column = min(slack, key=lambda j: slack[j][0])
            step, parent = slack.pop(column)
            for r in rows:
                row_price[r] -= step
            for j in reached:
                column_price[j] += step
            slack = {j: (gap - step, r) for j, (gap, r) in slack.items()}
            reached[column] = parent
            if owner[column] is None:
                break
            rows.append(owner[column])
        while True:  # every row on the way takes the next column
            row = reached[column]
            before = next((j for j, r in enumerate(owner) if r == row), None)
            owner[column] = row
            if before is None:
                break
            column = before
    found: list[int | None] = [None] * n
    for j, row in enumerate(owner[:m]):
        if row is not None and scores[row][j]:
            found[row] = j
    return found


def _renames(columns: pd.DataFrame) -> pd.DataFrame:
    """The renames of one table from its unmatched columns on both sides."""
    ordered = columns.sort_values(["ordinal_position", "column_name"])
    src, dst = (ordered[ordered["in_source"] == side].to_dict("records") for side in (True, False))

    def score(a: dict, b: dict) -> int:
        name = a["column_name"].lower() == b["column_name"].lower()
        if not name and a["column_type"] != b["column_type"]:
            return 0
        return name + sum(a[c] == b[c] for c in ("ordinal_position", "column_type", "column_key", "column_default"))

    scores = [[score(a, b) for b in dst] for a in src]
    pairs = [(a, dst[j], row[j]) for a, row, j in zip(src, scores, best_pairs(scores)) if j is not None]
    rows = [(a["table_schema"], a["table_name"], a["column_name"], b["column_name"], s) for a, b, s in pairs]
    return pd.DataFrame(rows, columns=["table_schema", "table_name", "source_name", "dest_name", "score"])


def renamed_columns(src_columns: DataFrame, dst_columns: DataFrame) -> DataFrame:
    """(table_schema, table_name, source_name, dest_name, score): which columns of one name only are likely one column.

    Two such columns may pair if their type is equal or their names differ only
    in case.  The score, 1 to 5, counts what is equal: name regardless of case,
    position, type, key and default.  Each table gets the pairs with the
    greatest total (see :func:`best_pairs`).
    """
    def only(one: DataFrame, other: DataFrame, in_source: bool) -> DataFrame:
        unmatched = one.join(other.select(*NAME_COLUMNS), NAME_COLUMNS, "left_anti")
        return unmatched.select(
            *NAME_COLUMNS, "ordinal_position", "column_type", "column_key", F.struct("column_default").alias("_default"), F.lit(in_source).alias("in_source")
        )

    both = only(src_columns, dst_columns, True).unionByName(only(dst_columns, src_columns, False))
    # A missing default and an empty one differ; as text, one has a mark before it.
    default = F.coalesce(F.concat(F.lit("="), F.col("_default.column_default")), F.lit("")).alias("column_default")
    candidates = both.select(*(c for c in both.columns if c != "_default"), default)
    return candidates.groupBy(*PAIR).applyInPandas(_renames, "table_schema string, table_name string, source_name string, dest_name string, score int")
