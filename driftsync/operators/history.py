"""What changed over time: versions of rows with their time spans, running balances, and changes between catalog exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftsync.functions.calendar import week_end, week_start
from driftsync.operators.diff import PAIR

CHANGING_ATTRIBUTES = ["ordinal_position", "column_type", "column_key", "column_default"]


def version_spans(rows: DataFrame, keys: list[str], since: str, order_by: list[str]) -> DataFrame:
    """One row per key and ``since``, plus ``valid_to``: when the key's next version starts, NULL for its latest.

    Rows that share both are one version; the greatest by ``order_by``, then by
    the other columns in table order, is kept.
    """
    rest = order_by + [c for c in rows.columns if c not in (*keys, since, *order_by)]
    versions = rows.groupBy(*keys, since).agg(F.max(F.struct(*rest)).alias("_v"))
    following = F.lead(since).over(Window.partitionBy(*keys).orderBy(since))
    return versions.select(*(F.col("_v")[c].alias(c) if c in rest else F.col(c) for c in rows.columns), following.alias("valid_to"))


def weekly_balances(rows: DataFrame, by: list[str], day: str, amount: str) -> DataFrame:
    """Opening balance, movement and closing balance per ``by`` and calendar-year week with rows.

    Rows are summed per week before the running total, so a busy account costs
    one row per week there.  A NULL amount counts as 0; rows without a day
    belong to no week.
    """
    weeks = rows.where(F.col(day).isNotNull()).groupBy(*by, week_start(day).alias("start_date"), week_end(day).alias("end_date"))
    weeks = weeks.agg(F.count("*").alias("lines"), F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,2)").alias("movement"))
    closing = F.sum("movement").over(Window.partitionBy(*by).orderBy("start_date")).cast("decimal(38,2)")
    weeks = weeks.withColumn("closing", closing)
    opening = (F.col("closing") - F.col("movement")).cast("decimal(38,2)")
    return weeks.select(*by, "start_date", "end_date", "lines", opening.alias("opening"), "movement", "closing")


def catalog_changes(tables: DataFrame, later_tables: DataFrame, columns: DataFrame, later_columns: DataFrame) -> DataFrame:
    """Tables and columns added, dropped or changed between two exports of one server's catalogs.

    Columns are compared in tables that both exports have, and matched by exact
    name.  A changed column gives one row per attribute, with both values as text.
    """

    def sides(first: DataFrame, later: DataFrame, names: list[str], values: list[str]) -> DataFrame:
        row = F.struct(*(F.col(v).cast("string").alias(v) for v in values), F.lit(1).alias("listed"))
        both = first.select(*names, row.alias("old"), F.lit(None).alias("new")).union(later.select(*names, F.lit(None), row))
        return both.groupBy(*names).agg(F.max("old").alias("old"), F.max("new").alias("new"))

    found = sides(tables, later_tables, PAIR, [])
    kept = found.where("old IS NOT NULL AND new IS NOT NULL").select(*PAIR)
    whole = F.when(F.col("new").isNull(), "dropped").when(F.col("old").isNull(), "added")
    none = F.lit(None).cast("string")
    table_changes = found.where(whole.isNotNull()).select(
        F.concat(F.lit("table_"), whole).alias("change"), *PAIR, none.alias("column_name"), none.alias("attribute"), none.alias("old_value"), none.alias("new_value")
    )
    matched = sides(columns, later_columns, [*PAIR, "column_name"], CHANGING_ATTRIBUTES).join(kept, PAIR, "left_semi")
    pairs = [F.struct(F.lit(a).alias("attribute"), F.col("old")[a].alias("old_value"), F.col("new")[a].alias("new_value")) for a in CHANGING_ATTRIBUTES]
    differing = F.filter(F.array(*pairs), lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))
    one = F.array(F.struct(none.alias("attribute"), none.alias("old_value"), none.alias("new_value")))
    changed = matched.select(
        F.concat(F.lit("column_"), F.coalesce(whole, F.lit("changed"))).alias("change"), *PAIR, "column_name", F.explode(F.when(whole.isNotNull(), one).otherwise(differing)).alias("d")
    )
    return table_changes.union(changed.select("change", *PAIR, "column_name", "d.*"))
