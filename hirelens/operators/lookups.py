"""Decoding ids through the small lookup table and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, rows: int, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when its counted size ``rows`` is within ``max_rows``.

    Beyond the bound the join stays a shuffle join, which adaptive execution
    may still turn into a broadcast from measured shuffle sizes.
    """
    return F.broadcast(df) if rows <= max_rows else df


class Lookups:
    """All small named lookups: one table with ``kind`` naming the source.

    The table is fixed-size reference data; it is counted once and
    broadcast only while the count stays within the bound.
    """

    def __init__(self, lookup: DataFrame, max_rows: int):
        self.table = lookup.select("_id", "kind", "name", "ref_id", "order_number")
        self.rows = self.table.count()
        self.max_rows = max_rows

    def bcast(self, df: DataFrame) -> DataFrame:
        """Broadcast a DataFrame derived from the lookup table (size checked)."""
        return broadcast_if_small(df, self.rows, self.max_rows)

    def kind(self, kind: str) -> DataFrame:
        return self.table.where(F.col("kind") == kind)

    def names(self, kind: str, id_name: str, name_name: str) -> DataFrame:
        """(id, name) pairs of one lookup kind, ready to broadcast."""
        return self.bcast(self.kind(kind).select(F.col("_id").alias(id_name), F.col("name").alias(name_name)))

    def decode(self, df: DataFrame, col: str, kind: str, out: str) -> DataFrame:
        """Left-join the name of ``df[col]`` in lookup ``kind`` as column ``out``."""
        key = f"_lk_{out}"
        dim = self.names(kind, key, out)
        return df.join(dim, F.col(col) == F.col(key), "left").drop(key)

    def stages(self) -> DataFrame:
        """Stage id with its name and its stage type's name."""
        stages = self.kind("stages").select(
            F.col("_id").alias("_stage_id"), F.col("name").alias("_stage_name"), F.col("ref_id").alias("_stype_id"))
        types = self.kind("stagesType").select(F.col("_id").alias("_t_id"), F.col("name").alias("_stage_type"))
        return self.bcast(stages.join(types, F.col("_stype_id") == F.col("_t_id"), "left")
                       .select("_stage_id", "_stage_name", "_stage_type"))

    def steps(self) -> DataFrame:
        """Automation step id with its type, order, sub-condition and condition."""
        steps = self.kind("Automationstep").select(
            F.col("_id").alias("_step_id"), F.col("name").alias("_step_type"),
            F.col("order_number").try_cast("int").alias("_step_order"), F.col("ref_id").alias("_sub_id"))
        subs = self.kind("Sub_conditional").select(
            F.col("_id").alias("_s_id"), F.col("name").alias("_subcon"), F.col("ref_id").alias("_con_id"))
        cons = self.kind("Conditional").select(F.col("_id").alias("_c_id"), F.col("name").alias("_con"))
        return self.bcast(steps.join(subs, F.col("_sub_id") == F.col("_s_id"), "left")
                       .join(cons, F.col("_con_id") == F.col("_c_id"), "left")
                       .select("_step_id", "_step_type", "_step_order", "_subcon", "_con"))

    def type_id(self, kind: str, name: str) -> DataFrame:
        """Ids of the rows of ``kind`` called ``name`` (a one-column DataFrame)."""
        return self.bcast(self.kind(kind).where(F.col("name") == name).select(F.col("_id").alias("_type_id")))
