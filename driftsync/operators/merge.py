"""Keyed merges: upsert (overwrite on conflict), insert-if-absent (keep), and their counts.

Semantics, per key:

=====================  ==================  ==================  ===========
Key is in              overwrite           keep                action
=====================  ==================  ==================  ===========
source only            source row          source row          inserted
both, rows differ      source row          destination row     updated
both, rows equal       same row            same row            unchanged
destination only       destination row     destination row     retained
=====================  ==================  ==================  ===========

Under ``keep`` every shared key counts as unchanged.  A NULL in any key column
never conflicts: such source rows are appended once per occurrence and count as
inserted.  With an empty key list every source row is appended.  Repeated
source keys are resolved before the merge to one row per key: the greatest by
the order columns, then by the remaining columns in table order (NULL lowest,
text in binary order) — or the least, for ``keep``, which inserts the earliest
version.

Plan shape: the resolution is one hash-partitioned aggregate over the source
(partial aggregation first, so a key repeated millions of times costs one row
per task before the shuffle).  Under ``overwrite`` both sides then meet in one
full outer join: one scan and one shuffle each.  Under ``keep``, destination
rows are streamed past the source's keys, and new keys come from an anti-join.
Result rows and their action come out of one plan, so a write can count actions
through an observation without a second pass.  Rows with an incomplete key can
never match; they are kept from meeting in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from driftsync.functions.rows import keys_incomplete, keys_present, version_order

ACTIONS = ("inserted", "updated", "unchanged", "retained")
OVERWRITE = "overwrite"
KEEP = "keep"
ACTION_COL = "_action"
BEFORE_COL = "_before"
SOLO_COL = "_solo"


def numbered(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``_solo``: 0 beside a complete key, else a number of the row's own.

    Grouped or joined by the key and this number, a row with an incomplete key
    meets no other row, and such rows spread over all tasks.
    """
    return rows.withColumn(SOLO_COL, F.when(keys_incomplete(keys), F.monotonically_increasing_id() + 1).otherwise(F.lit(0)))


def resolve_versions(
    src: DataFrame, keys: list[str], order_by: list[str] | None = None, latest: bool = True, keep_incomplete: bool = False
) -> DataFrame:
    """One row per non-NULL key: the greatest (``latest``) or least version.

    Versions rank by ``order_by``, then by the other non-key columns in table
    order; exact duplicates count once.  Rows with a NULL key are dropped here
    (see :func:`incomplete_key_rows`), or with ``keep_incomplete`` stay once per
    occurrence, all rows with their number (see :func:`numbered`).
    """
    ranking = version_order(src.columns, keys, order_by)
    pick = F.max if latest else F.min
    winner = pick(F.struct(*[F.col(c) for c in ranking])).alias("_v")
    number = [SOLO_COL] if keep_incomplete else []
    rows = numbered(src, keys) if keep_incomplete else src.where(keys_present(keys))
    resolved = rows.groupBy(*keys, *number).agg(winner)
    return resolved.select(*[F.col(k) if k in keys else F.col("_v")[k].alias(k) for k in src.columns], *number)


def incomplete_key_rows(src: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows with a NULL in some key column, once per occurrence."""
    return src.where(keys_incomplete(keys))


def merge_with_actions(
    dst: DataFrame,
    src: DataFrame,
    keys: list[str],
    *,
    policy: str = OVERWRITE,
    order_by: list[str] | None = None,
    resolve: bool = True,
    before: bool = False,
) -> DataFrame:
    """Merged table rows in the destination's column order plus an ``_action`` column.

    With ``before`` (``overwrite`` only), updated rows also carry the row they
    replace as the struct ``_before``.

    ``src`` columns are matched to ``dst`` by name.  With ``resolve`` false the
    caller guarantees unique non-NULL source keys.
    """
    if policy not in (OVERWRITE, KEEP):
        raise ValueError(f"unknown conflict policy {policy!r}")
    columns = dst.columns
    src = src.select(*columns)
    if not keys:
        return dst.withColumn(ACTION_COL, F.lit("retained")).unionByName(src.withColumn(ACTION_COL, F.lit("inserted")))

    if policy == OVERWRITE:
        return _overwritten(dst, src, keys, order_by, resolve, before)
    resolved = resolve_versions(src, keys, order_by, latest=False) if resolve else src.where(keys_present(keys))
    s = resolved.select(*keys, F.struct(*[F.col(c) for c in columns]).alias("_s"))
    # Kept destination rows only need to know whether the source has their key.
    known = s.select(*keys, F.lit(True).alias("_known"))
    action = F.when(F.col("_known"), "unchanged").otherwise("retained")
    existing = dst.join(known, on=keys, how="left").select(*columns, action.alias(ACTION_COL))
    new_keys = s.join(dst.where(keys_present(keys)).select(*keys).distinct(), on=keys, how="left_anti")
    inserted = new_keys.select(*[F.col("_s")[c].alias(c) for c in columns], F.lit("inserted").alias(ACTION_COL))
    appended = incomplete_key_rows(src, keys).withColumn(ACTION_COL, F.lit("inserted"))
    return existing.unionByName(inserted).unionByName(appended)


def _overwritten(dst: DataFrame, src: DataFrame, keys: list[str], order_by: list[str] | None, resolve: bool, before: bool) -> DataFrame:
    """The overwrite policy: one scan and one shuffle of each side, met in a full outer join.

    A row with an incomplete key gets a number of its own beside the key, so it
    meets no other row and such rows spread over all tasks.
    """
    columns = dst.columns
    solo = F.when(keys_present(keys), F.lit(0).cast("long")).otherwise(F.monotonically_increasing_id() + 1).alias("_solo")
    by = [*keys, "_solo"]
    s = src.select(*columns, solo)
    if resolve:
        ranking = version_order(columns, keys, order_by)
        s = s.groupBy(*by).agg(F.max(F.struct(*ranking)).alias("_v"))
        s = s.select(*by, F.struct(*[(F.col(c) if c in keys else F.col("_v")[c]).alias(c) for c in columns]).alias("_s"))
    else:
        s = s.select(*by, F.struct(*columns).alias("_s"))
    d = dst.select(*columns, solo).select(*by, F.struct(*columns).alias("_d"))
    src_row, dst_row = F.col("_s"), F.col("_d")
    row = F.coalesce(src_row, dst_row)
    action = (
        F.when(src_row.isNull(), "retained").when(dst_row.isNull(), "inserted").when(src_row.eqNullSafe(dst_row), "unchanged").otherwise("updated")
    )
    replaced = [F.when(action == "updated", dst_row).alias(BEFORE_COL)] if before else []
    return d.join(s, on=by, how="full").select(*[row[c].alias(c) for c in columns], action.alias(ACTION_COL), *replaced)


def upsert(dst: DataFrame, src: DataFrame, keys: list[str], order_by: list[str] | None = None) -> DataFrame:
    """Destination rows overwritten by the (resolved) source on key conflict."""
    return merge_with_actions(dst, src, keys, policy=OVERWRITE, order_by=order_by).drop(ACTION_COL)


def insert_if_absent(dst: DataFrame, src: DataFrame, keys: list[str], order_by: list[str] | None = None) -> DataFrame:
    """Source rows whose key the destination lacks are added; existing rows stay."""
    return merge_with_actions(dst, src, keys, policy=KEEP, order_by=order_by).drop(ACTION_COL)


def upsert_rows(dst: DataFrame, rows: list, keys: list[str]) -> DataFrame:
    """Upsert a small caller-supplied list of rows (tuples or dicts in the destination's schema)."""
    batch = dst.sparkSession.createDataFrame(rows, dst.schema)
    return upsert(dst, batch, keys)


def action_counts_columns(action: Column) -> list[Column]:
    """Four count aggregates, one per action, named after the action."""
    return [F.count_if(action == F.lit(a)).alias(a) for a in ACTIONS]


def counts_as_rows(one_row: DataFrame) -> DataFrame:
    """Turn a one-row frame with one column per action into rows (action, rows)."""
    pairs = ", ".join(f"'{a}', `{a}`" for a in ACTIONS)
    return one_row.selectExpr(f"stack({len(ACTIONS)}, {pairs}) as (action, rows)")


def action_counts(merged: DataFrame) -> DataFrame:
    """Rows (action, rows) for all four actions, zeros included, from a merge plan."""
    return counts_as_rows(merged.agg(*action_counts_columns(F.col(ACTION_COL))))


def observe_actions(merged: DataFrame, name: str = "merge_actions") -> tuple[DataFrame, Observation]:
    """Attach exact per-action counters that fill in while the merged rows are written."""
    observation = Observation(name)
    observed = merged.observe(observation, *action_counts_columns(F.col(ACTION_COL)), F.count(F.lit(1)).alias("rows"))
    return observed.drop(ACTION_COL), observation


def affected_rows(counts: DataFrame) -> DataFrame:
    """Database-style affected-row figure: 1 per insert, 2 per update, 0 otherwise."""
    return counts.agg(
        F.sum(F.when(F.col("action") == "inserted", F.col("rows")).when(F.col("action") == "updated", 2 * F.col("rows")).otherwise(0))
        .cast("bigint")
        .alias("affected_rows")
    )
