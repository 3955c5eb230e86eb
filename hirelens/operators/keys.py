"""Keyed picking without windows.

"Keep the first row of each group" is written as an aggregate of
``min(struct(order keys..., id))`` rather than ``row_number()`` over a
window.  The aggregate combines map-side, so a group holding a third of all
rows is reduced to one row per input partition before the shuffle; a window
would sort that whole group in one task.  Winners are then joined back on
the row id, which is unique and therefore evenly spread.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.config import DEFAULT_SETTINGS
from hirelens.session import fresh_dir, materialize


@dataclass(frozen=True)
class Order:
    """One sort key: ``kind`` is 'ts', 'date' or 'text'; NULLs always sort last."""
    expr: Column
    descending: bool = False
    kind: str = "ts"

    def keys(self) -> list[Column]:
        e = self.expr
        if not self.descending:
            value = e
        elif self.kind == "ts":
            value = -F.unix_micros(e)
        elif self.kind == "date":
            value = -F.unix_date(e)
        else:
            raise ValueError("descending text keys need pick_last")
        return [e.isNull(), value]


def _packed(orders: list[Order], id_col: str, payload: list[str]) -> Column:
    fields = []
    for i, o in enumerate(orders):
        for j, k in enumerate(o.keys()):
            fields.append(k.alias(f"_o{i}_{j}"))
    fields.append(F.col(id_col).alias("_id_"))
    fields += [F.col(c).alias(c) for c in payload]
    return F.struct(*fields)


def pick_first(df: DataFrame, group: list, orders: list[Order], id_col: str,
               payload: tuple = ()) -> DataFrame:
    """Per group, the row first by ``orders`` then ``id_col`` ascending.

    Returns the group columns, ``id_col`` and the ``payload`` columns of the
    winning row.  Group columns may be NULL; NULL forms its own group.
    """
    group_cols = [F.col(g) if isinstance(g, str) else g for g in group]
    agg = df.groupBy(*group_cols).agg(F.min(_packed(orders, id_col, list(payload))).alias("_w"))
    names = [g if isinstance(g, str) else None for g in group]
    keep = [F.col(n) for n in names if n is not None]
    return agg.select(*keep, F.col("_w._id_").alias(id_col), *[F.col(f"_w.{c}").alias(c) for c in payload])


def mark_first(df: DataFrame, group: list, orders: list[Order], id_col: str, flag: str,
               source: DataFrame | None = None) -> DataFrame:
    """Add boolean ``flag``: TRUE on the first row of each group, else FALSE.

    The first rows are looked for in ``source`` (default: ``df``).
    """
    winners = pick_first(df if source is None else source, group, orders, id_col).select(F.col(id_col).alias("_win"), F.lit(True).alias(flag))
    return (df.join(winners, F.col(id_col) == F.col("_win"), "left")
              .drop("_win")
              .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def latest_by_key(df: DataFrame, key: str = "_id", order: str = "batch_id") -> DataFrame:
    """One row per ``key``: the one with the highest ``order`` value.

    Rows that tie on (key, order) are copies in the landing logs; the struct
    maximum still breaks any tie deterministically on the remaining columns.
    """
    others = [c for c in df.columns if c not in (key, order)]
    packed = F.max(F.struct(F.col(order).alias(order), *[F.col(c).alias(c) for c in others])).alias("_s")
    return df.groupBy(key).agg(packed).select(*[
        F.col(key) if c == key else F.col(f"_s.{c}").alias(c) for c in df.columns
    ])


def latest_of_repeated(df: DataFrame, key: str = "_id", order: str = "batch_id",
                       max_repeated: int = DEFAULT_SETTINGS.broadcast_max_rows) -> DataFrame:
    """``latest_by_key`` for wide rows whose keys seldom repeat.

    A first pass shuffles nothing but keys and finds those that repeat; only
    their rows are then shuffled to be compared, the others stay where they are.
    With more than ``max_repeated`` such keys all rows are shuffled.
    """
    repeated = df.groupBy(F.col(key).alias("_repeated")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    repeated = materialize(repeated.select("_repeated"), fresh_dir(df.sparkSession, "repeated_keys"))
    if repeated.count() > max_repeated:
        return latest_by_key(df, key, order)
    same = F.col(key).eqNullSafe(F.col("_repeated"))
    several = df.join(F.broadcast(repeated), same, "left_semi")
    return df.join(F.broadcast(repeated), same, "left_anti").unionByName(latest_by_key(several, key, order))
