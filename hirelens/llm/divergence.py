"""How the sources of each language differ in the words they use."""

from __future__ import annotations

import math
import string

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hirelens.session import fresh_dir, materialize

#: What stands between terms: ASCII characters other than letters.
BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Stands between the language and the term of a vocabulary entry; terms never contain it.
MARK = "\u0000"
#: Documents in which a term must occur.
LEAST_DOCUMENTS = 3
#: Different terms that one vocabulary is made from, kept or not; it is held by the driver and every executor.
VOCABULARY_TERMS = 4_000_000
#: Telling terms listed for each source.
TOP_TERMS = 200
#: Shares are whole numbers of this many parts.
PARTS = 1_000_000_000


def document_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source`` and the ``terms`` of each document, each term behind its language."""
    text, lang, source = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source"))
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    # Splitting takes a fraction of the time of extracting all matches.
    found = docs.select(text, lang, source).select("lang", "source", F.split(lower, BETWEEN).alias("terms"))
    return found.withColumn("terms", F.transform("terms", lambda t: F.concat("lang", F.lit(MARK), t)))


def term_counts(terms: DataFrame, slices: int) -> DataFrame:
    """Occurrences of every kept term in every source: ``lang``, ``source``, ``term``, ``count``.

    A term carries its language, so one CountVectorizer counts documents for
    each language by itself.  With more than one slice, terms are dealt out by
    hash and every slice has its own vocabulary.
    """
    spark = terms.sparkSession
    parts = None
    for i in range(slices):
        mine = terms if slices == 1 else terms.withColumn(
            "terms", F.filter("terms", lambda t: F.pmod(F.xxhash64(t), F.lit(slices)) == i))
        # CountVectorizer refuses an empty vocabulary; the mark alone is never a term.
        filler = spark.range(LEAST_DOCUMENTS).select(F.array(F.lit(MARK)).alias("terms"))
        vectorizer = CountVectorizer(inputCol="terms", outputCol="vector", minDF=LEAST_DOCUMENTS,
                                     vocabSize=2 ** 31 - 1)
        model = vectorizer.fit(mine.select("terms").unionByName(filler))
        folder = fresh_dir(spark, "vocabulary")
        model.save(folder)
        entries = spark.read.parquet(f"{folder}/data").select(F.posexplode("vocabulary").alias("index", "entry"))
        vector = F.unwrap_udt("vector")
        cells = model.transform(mine).select("source", F.inline(F.arrays_zip(
            vector.getField("indices").alias("index"), vector.getField("values").alias("n"))))
        sums = cells.groupBy("source", "index").agg(F.sum("n").cast("long").alias("count"))
        part = sums.join(entries, "index").select(
            F.expr(f"left(entry, length(entry) - length(substring_index(entry, '{MARK}', -1)) - 1)").alias("lang"),
            "source", F.substring_index("entry", MARK, -1).alias("term"), "count")
        # What splitting leaves before the first term and after the last one is empty.
        part = materialize(part.where("term != ''"), fresh_dir(spark, "term_counts"))
        parts = part if parts is None else parts.unionByName(part)
    return parts


def _share(count, total, kept):
    """``1 + floor(PARTS * (count + 1) / (total + kept))``, exact."""
    return F.expr(f"1 + (cast({PARTS} as decimal(10,0)) * cast({count} + 1 as decimal(19,0))) "
                  f"div cast({total} + {kept} as decimal(19,0))")


def _distance(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q})) div {q}"


def _pair_values(counts: DataFrame, users: DataFrame, groups: DataFrame) -> DataFrame:
    """``id``, ``item`` and ``value`` of every two different sources of a language.

    Only terms that both sources use are looked at one by one.  Terms that one
    of them lacks have that source's least share ``p0``, so they are summed by
    how often the other uses them.
    """
    other = groups.select("lang", F.col("id").alias("item_id"), F.col("source").alias("item"), F.col("p0").alias("q0"))
    pairs = groups.join(other, "lang").where("id != item_id").select("id", "item_id", "item", "p0", "q0", "kept")
    base = pairs.select("id", "item_id", F.expr(f"kept * ({_distance('p0', 'q0')})").alias("value"))
    by_share = counts.groupBy("id", "p").agg(F.count("*").alias("terms"))
    mine = pairs.join(by_share, "id").select("id", "item_id", F.expr(
        f"terms * ({_distance('p', 'q0')} - {_distance('p0', 'q0')})").alias("value"))
    theirs = pairs.join(by_share.select(F.col("id").alias("item_id"), F.col("p").alias("q"), "terms"), "item_id").select(
        "id", "item_id", F.expr(f"terms * ({_distance('p0', 'q')} - {_distance('p0', 'q0')})").alias("value"))
    both = (users.where("size(users) > 1").select("users", F.inline("users"))
            .select("id", "p", "p0", F.explode("users").alias("o")).where("id != o.id")
            .select("id", F.col("o.id").alias("item_id"), F.expr(
                f"{_distance('p', 'o.p')} - {_distance('p', 'o.p0')} - {_distance('p0', 'o.p')} "
                f"+ {_distance('p0', 'o.p0')}").alias("value")))
    rows = base.unionByName(mine).unionByName(theirs).unionByName(both)
    return (rows.groupBy("id", "item_id").agg(F.sum("value").alias("value"))
            .join(pairs.select("id", "item_id", "item"), ["id", "item_id"]).select("id", "item", "value"))


def source_divergence(docs: DataFrame, vocabulary_terms: int = VOCABULARY_TERMS) -> DataFrame:
    """What sets each source of a language apart, from the words of whole texts.

    A language keeps the terms that at least LEAST_DOCUMENTS of its documents
    use.  In a source, a term's share counts one occurrence more than there
    are, so that no share is zero.  Two shares p and q are ``(p - q)² / q``
    apart, rounded down.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` has every other source of the language, the most distant
    first.  Part ``term`` has the TOP_TERMS terms that the source uses most
    beyond its language as a whole.  Ties go by ``item``.

    NULL text, language and source count as empty text.  Repeated rows count
    each time.  A source without terms still has its pairs, and a language that
    keeps no terms has pairs of value 0.  Other columns are not read.

    The vocabulary is built in slices of about ``vocabulary_terms`` different
    terms, so its size on the driver does not grow with the corpus.
    """
    terms = materialize(document_terms(docs), fresh_dir(docs.sparkSession, "terms"))
    different = terms.select(F.explode("terms").alias("t")).agg(F.approx_count_distinct("t")).first()[0]
    counts = term_counts(terms, max(1, math.ceil(different / vocabulary_terms)))
    whole = counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"))
    langs = whole.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_count").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = (terms.select("lang", "source").distinct().join(langs, "lang", "left")
              .join(totals, ["lang", "source"], "left").na.fill(0, ["kept", "lang_total", "total"])
              # A language without terms has no shares; any will do for its pairs.
              .withColumn("p0", F.when(F.col("kept") > 0, _share("0", "total", "kept")).otherwise(1))
              # Numbers stand for the sources from here on, as comparing names takes longer.
              .withColumn("id", F.monotonically_increasing_id()))
    groups = materialize(groups, fresh_dir(docs.sparkSession, "sources"))
    counts = counts.join(groups, ["lang", "source"]).withColumn("p", _share("count", "total", "kept"))
    users = materialize(
        counts.groupBy("lang", "term").agg(
            F.collect_list(F.struct("id", "p", "p0")).alias("users"), F.sum("count").alias("lang_count"),
            F.first("lang_total").alias("lang_total"), F.first("kept").alias("kept"))
        .select("term", "users", _share("lang_count", "lang_total", "kept").alias("q")),
        fresh_dir(docs.sparkSession, "shares"))
    shares = users.select("term", "q", F.inline("users"))
    pairs = _pair_values(shares, users, groups).withColumn("part", F.lit("pair"))
    told = shares.where("p > q").select("id", F.col("term").alias("item"), F.expr(_distance("p", "q")).alias("value"))
    order = Window.partitionBy("id").orderBy(F.desc("value"), "item")
    told = told.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS)
    rows = pairs.withColumn("rank", F.row_number().over(order)).unionByName(told.withColumn("part", F.lit("term")))
    return rows.join(groups.select("id", "lang", "source"), "id").select("lang", "source", "part", "item", "value", "rank")


#: The same result in plain SQL, over a view ``documents``.
SOURCE_DIVERGENCE_SQL = r"""
WITH words AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                       '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents),
uses AS (SELECT doc, lang, source, unnest(terms) AS term FROM words),
kept AS (SELECT lang, term FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
sizes AS (SELECT lang, count(*) AS v FROM kept GROUP BY lang),
found AS (SELECT lang, source, term, count(*) AS n FROM uses SEMI JOIN kept USING (lang, term) GROUP BY ALL),
groups AS (
  SELECT g.lang, g.source, coalesce(v, 0) AS v,
    coalesce((SELECT sum(n) FROM found f WHERE f.lang = g.lang AND f.source = g.source), 0) AS total
  FROM (SELECT DISTINCT lang, source FROM words) g LEFT JOIN sizes USING (lang)),
shares AS (
  SELECT g.lang, g.source, k.term, coalesce(n, 0) AS n,
    1 + (1000000000::HUGEINT * (coalesce(n, 0) + 1)) // (total + v)::HUGEINT AS p
  FROM groups g JOIN kept k ON k.lang = g.lang
  LEFT JOIN found f ON f.lang = g.lang AND f.source = g.source AND f.term = k.term),
whole AS (
  SELECT lang, term, 1 + (1000000000::HUGEINT * (n + 1)) // (sum(n) OVER (PARTITION BY lang) + v)::HUGEINT AS q
  FROM (SELECT lang, term, sum(n) AS n FROM found GROUP BY ALL) JOIN sizes USING (lang)),
pairs AS (
  SELECT a.lang, a.source, b.source AS item,
    coalesce((SELECT sum(((x.p - y.p) * (x.p - y.p)) // y.p) FROM shares x JOIN shares y USING (lang, term)
              WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source),
told AS (
  SELECT lang, source, term AS item, ((p - q) * (p - q)) // q AS value
  FROM shares JOIN whole USING (lang, term) WHERE n > 0 AND p > q),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY part, lang, source ORDER BY value DESC, item) AS rank
  FROM (SELECT 'pair' AS part, * FROM pairs UNION ALL SELECT 'term', * FROM told))
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE part = 'pair' OR rank <= 200
"""
