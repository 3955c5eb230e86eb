"""Comparing the marts of two runs row by row, as when a new pipeline runs beside an old one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.plans import publish
from hirelens.plans.models import Models
from hirelens.session import materialize

# The columns that tell the rows of each mart apart.
MART_KEYS = {
    "candidates": ("candidate_id",), "events_detail": ("event_id",),
    "events_monthly": ("period", "recruiter", "event_type", "job_id"), "jobs": ("job_id",),
    "clients": ("client_id", "client_name"), "screens": ("screen_id",), "users": ("user_id",),
    "job_goals": ("goal_id",),
}


def changed_rows(earlier: DataFrame, later: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The keys whose rows differ, with ``change``: 'added', 'removed' or 'changed'.

    Keys are unique in each table.  NULL equals NULL, in keys too; text
    compares exactly.  One full join by key; equal rows leave the plan there.
    """
    values = [c for c in earlier.columns if c not in keys]

    def side(df: DataFrame, name: str) -> DataFrame:
        # The constant keeps the struct of a row that has only NULLs apart from a missing row.
        return df.select(*[F.col(k).alias(f"{name}_{k}") for k in keys], F.struct(F.lit(1), *values).alias(name))

    same_key = reduce(lambda a, b: a & b, [F.col(f"old_{k}").eqNullSafe(F.col(f"new_{k}")) for k in keys])
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
    return (side(earlier, "old").join(side(later, "new"), same_key, "full_outer").withColumn("change", change)
            .where(F.col("change").isNotNull())
            .select(*[F.coalesce(f"old_{k}", f"new_{k}").alias(k) for k in keys], "change"))


def compare_marts(earlier: Models, later: Models, out_dir: str) -> DataFrame:
    """Per mart, how many rows two runs have and how many were added, removed, changed or stayed the same.

    The keys of the rows that differ are written to ``<out_dir>/<mart>``.
    """
    old, new = publish.parquet_marts(earlier), publish.parquet_marts(later)
    parts = []
    for mart, keys in MART_KEYS.items():
        changes = materialize(changed_rows(old[mart][0], new[mart][0], keys), f"{out_dir.rstrip('/')}/{mart}")
        number = lambda kind: F.count(F.when(F.col("change") == kind, 1)).alias(kind)
        count = lambda df, name: df.agg(F.count(F.lit(1)).alias(name))
        # Three one-row inputs.
        parts.append(count(old[mart][0], "earlier").crossJoin(count(new[mart][0], "later")).crossJoin(
            changes.agg(number("added"), number("removed"), number("changed"))).select(
                F.lit(mart).alias("mart"), "*", (F.col("earlier") - F.col("removed") - F.col("changed")).alias("same")))
    return reduce(DataFrame.unionByName, parts)
