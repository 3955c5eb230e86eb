"""Quality rules: fixed limits first, then robust multivariate outliers.

Five counts describe each text.  Texts that break a fixed limit are rejected.
The others are compared with their own kind: for each language and source, the
minimum covariance determinant gives a centre and a spread that a minority of
odd texts cannot bend, and a text too far from the centre (by Mahalanobis
distance) is rejected.  Kinds with few texts are judged by their language, and
rare languages by all texts.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirelens.llm.texts import slices
from hirelens.session import fresh_dir, materialize

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW = 5

#: Fixed limits: fewest words, and the largest share of repeated words in percent.
MIN_WORDS, MAX_REPEATED = 10, 20
#: Share of a group's texts that the estimate rests on, and passes that narrow it down.
CORE_SHARE, PASSES = 0.75, 6
#: Groups with fewer texts than this have no estimate of their own.
MIN_GROUP = 100
#: What a group's texts share at each level, narrowest first, and the columns that tell groups apart.
LEVELS = (("lang", "source"), ("lang",), ())
GROUP = ("level", "lang", "source")
#: Least variance of a transformed count, so that one that is nearly always zero has a spread.
MIN_VARIANCE = 0.25
#: Squared distance over which a text is an outlier.  Of normally distributed ones, one in 10 million is.
MAX_DISTANCE = 43.0
#: Distances are gathered in bins of this width in their logarithm.
BIN = 0.01


def count_text(text: str) -> tuple[int, ...]:
    """The five COUNTS of a text.

    Words stand between ASCII white space.  Repeated words are those in windows
    of five words found twice or more; repeated lines are those with a word
    that equal an earlier line.
    """
    words = text.encode().split()
    n = len(words)
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    repeated = 0
    if len(first := dict(zip(reversed(windows), range(len(windows) - 1, -1, -1)))) < len(windows):
        again = {w for i, w in enumerate(windows) if first[w] != i}
        end = 0
        for i, w in enumerate(windows):
            if w in again:
                repeated += i + WINDOW - max(i, end)
                end = i + WINDOW
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (n, len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def with_counts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``doc`` (a struct of the columns to keep), lang, source and the COUNTS of each text."""
    kept = docs.select(F.struct(*keep).alias("doc"), "lang", "source", "text")
    schema = StructType([*kept.drop("text").schema, *StructType.fromDDL(", ".join(f"{c} long" for c in COUNTS))])
    arrow = to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            for start, rows in slices(batch.column(3)):
                part = batch.slice(start, rows)
                counts = zip(*(count_text(t or "") for t in part.column(3).to_pylist()))
                yield pa.RecordBatch.from_arrays([*part.columns[:3], *(pa.array(c, pa.int64()) for c in counts)],
                                                 schema=arrow)

    return kept.mapInArrow(run, schema)


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def features() -> list[Column]:
    """The counts as nearly normal numbers: length, word length and shares, on log scales."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    share = lambda c: F.log1p(100 * F.col(c) / words)
    return [F.log(words), 4 * F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words), share("n_symbols"),
            share("n_dup_lines"), share("n_repeat_words")]


def _distance(x: list[Column]) -> Column:
    """Squared Mahalanobis distance from the columns ``centre`` and ``inverse``."""
    away = [c - F.col("centre")[i] for i, c in enumerate(x)]
    p = len(x)
    return sum((away[i] * away[j] * F.col("inverse")[i * p + j] for i in range(p) for j in range(p)), F.lit(0.0))


def _estimates(sums: DataFrame, p: int) -> DataFrame:
    """Centre, inverse covariance and log determinant from each group's sums."""
    def run(frames):
        for f in frames:
            rows = []
            for n, x, xx in zip(f["n"], f["x"], f["xx"]):
                mean = np.asarray(x) / n
                cov = np.asarray(xx).reshape(p, p) / n - np.outer(mean, mean)
                # A core without its tails is too narrow; for normal data this factor widens it again.
                cov = cov * CORE_WIDENING + MIN_VARIANCE * np.eye(p)
                rows.append((mean, np.linalg.inv(cov).ravel(), np.linalg.slogdet(cov)[1]))
            f = f[["start", *GROUP]].reset_index(drop=True)
            yield f.assign(**{c: pd.Series([r[i] for r in rows], dtype=object if i < 2 else float)
                              for i, c in enumerate(("centre", "inverse", "log_det"))})

    return sums.mapInPandas(run, "start int, level int, lang string, source string, centre array<double>, "
                                 "inverse array<double>, log_det double")


#: chi2(5) puts 75 % of its mass under 6.63, and chi2(7) 53.1 %; the ratio is the core's loss of variance.
CORE_WIDENING = 0.75 / 0.531


def _in_groups(rows: DataFrame) -> DataFrame:
    """Each row once for every group that it belongs to; lang and source are NULL where they don't matter."""
    groups = [F.struct(F.lit(level).alias("level"),
                       *[(F.col(c) if c in shared else F.lit(None)).cast("string").alias(c) for c in LEVELS[0]])
              for level, shared in enumerate(LEVELS)]
    rest = [c for c in rows.columns if c not in LEVELS[0]]
    return rows.select(F.explode(F.array(*groups)).alias("group"), "*").select("group.*", *rest)


def _same(a: str, b: str, columns: tuple[str, ...]) -> Column:
    """Whether rows of the DataFrames named ``a`` and ``b`` agree; NULLs are equal."""
    return reduce(Column.__and__, [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in columns])


def group_estimates(counted: DataFrame) -> DataFrame:
    """Centre and inverse covariance for each language and source, by minimum covariance determinant.

    They come from the narrowest group with MIN_GROUP texts: those of the
    language and source, of the language, or all.  If there are fewer texts
    altogether, nothing is returned.

    Two starts, all of a group's texts and the half with the least extreme
    counts, are each narrowed down: the texts nearest to the estimate give the
    next one.  The start that ends with the smaller determinant is taken.  One
    pass is one aggregate by group and distance bin over all texts, so a group
    of any size is combined where it is read.
    """
    spark = counted.sparkSession
    x = features()
    p = len(x)
    names = [f"x{i}" for i in range(p)]
    points = _in_groups(counted.where(~base_failed()).select("lang", "source", *[c.alias(n) for c, n in zip(x, names)]))
    column = [F.col(n) for n in names]

    middle = points.groupBy(*GROUP).agg(
        F.count("*").alias("n"), F.array(*[F.percentile_approx(c, 0.5) for c in column]).alias("centre"),
        F.array(*[F.var_pop(c) + MIN_VARIANCE for c in column]).alias("spread"))
    diagonal = F.array(*[1 / F.col("spread")[i] if i == j else F.lit(0.0) for i in range(p) for j in range(p)])
    estimate = materialize(
        middle.where(F.col("n") >= MIN_GROUP).select(F.explode(F.array(F.lit(0), F.lit(1))).alias("start"), *GROUP,
                                                     "centre", diagonal.alias("inverse")),
        fresh_dir(spark, "quality-start"))
    for number in range(PASSES):
        near = points.alias("p").join(estimate.alias("e"), _same("p", "e", GROUP)).select(
            "start", *[f"p.{c}" for c in GROUP], *column, _distance(column).alias("distance"))
        bins = near.groupBy("start", *GROUP, F.floor(F.log(F.col("distance") + 1e-9) / BIN).alias("bin")).agg(
            F.count("*").alias("n"), *[F.sum(c).alias(f"s{i}") for i, c in enumerate(column)],
            *[F.sum(column[i] * column[j]).alias(f"s{i}_{j}") for i in range(p) for j in range(i, p)])
        # The first pass of start 0 takes every text, that of start 1 the nearer half.
        share = F.when(F.col("start") == 0, 1.0).otherwise(0.5) if number == 0 else F.lit(CORE_SHARE)
        by_group = "partition by start, level, lang, source"
        core = (bins.withColumn("below", F.expr(f"sum(n) over ({by_group} order by bin) - n"))
                    .withColumn("total", F.expr(f"sum(n) over ({by_group})"))
                    .where(F.col("below") < share * F.col("total")))
        square = [f"s{min(i, j)}_{max(i, j)}" for i in range(p) for j in range(p)]
        sums = core.groupBy("start", *GROUP).agg(F.sum("n").alias("n"), F.array(*[F.sum(f"s{i}") for i in range(p)]).alias("x"),
                                        F.array(*[F.sum(s) for s in square]).alias("xx"))
        estimate = materialize(_estimates(sums, p), fresh_dir(spark, "quality-pass"))
    best = F.min_by(F.struct("centre", "inverse"), F.struct("log_det", "start")).alias("best")
    estimate = materialize(estimate.groupBy(*GROUP).agg(best), fresh_dir(spark, "quality-groups"))

    kinds = counted.select("lang", "source", F.col("lang").alias("own_lang"), F.col("source").alias("own_source"))
    narrowest = _in_groups(kinds.distinct()).alias("k").join(estimate.alias("e"), _same("k", "e", GROUP)).groupBy(
        "own_lang", "own_source").agg(F.min_by("best", "k.level").alias("best"))
    return narrowest.select(F.col("own_lang").alias("lang"), F.col("own_source").alias("source"), "best.*")


def judge(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``doc`` (a struct of the columns ``keep``), the COUNTS, base_failed and kept of every document.

    NULL texts have no words and fail.  NULL languages and sources form groups
    like any other.  Repeated rows are judged alike and all stay.
    """
    spark = docs.sparkSession
    counted = materialize(with_counts(docs, keep), fresh_dir(spark, "quality-counts"))
    estimate = materialize(group_estimates(counted), fresh_dir(spark, "quality-estimates"))
    near = F.coalesce(_distance(features()) <= MAX_DISTANCE, F.lit(True))
    judged = counted.alias("c").join(estimate.alias("e"), _same("c", "e", LEVELS[0]), "left")
    return judged.select("doc", *COUNTS, base_failed().alias("base_failed"), (~base_failed() & near).alias("kept"))


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with all their columns."""
    return judge(docs, docs.columns).where("kept").select("doc.*")
