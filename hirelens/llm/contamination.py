"""Finding benchmark passages in training texts, also with some words replaced.

Both sides are hashed by spaced seeds: fixed masks that look at some words of
a window and skip the others, so a replaced word leaves seeds that skip it
unharmed.  Where a text and a benchmark item share a seed, they are laid side
by side and compared word by word.  The longest stretch of the item that the
text has is what counts, so a part of a long item is found too.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hirelens.session import fresh_dir, materialize

#: Word positions that each mask looks at.  However a fifth of 8 to 19 words are replaced, one mask misses them all
#: somewhere.  Longer stretches can be parted into such ones, of which one has no more than its fifth replaced.
MASKS = ((0, 1, 2, 3, 5), (0, 1, 3, 4, 7), (0, 2, 5, 6, 7))
#: Items of fewer words are looked for by their halves, of which a single replaced word leaves one whole, and those
#: under ``HALVED`` words, which must stand whole, by all their words.
SPAN, HALVED = 8, 5
#: Documents are dropped only for items of so many words: shorter ones are everyday speech.
TELLING = 8
#: Of every OF words in a stretch, as many as ENOUGH must stand at their places in a text.
ENOUGH, OF = 4, 5
#: Words of a stretch that is reported however long its item is.  Shorter ones have to make up the item.
STRETCH = 13
#: Places by which a word may be off, as words after an inserted or left-out one are.
DRIFT = 1
#: Size of the filter that seeds pass before they are joined, in 64-bit words: at least one for every seed, so that no
#: more than one other seed in 64 passes by chance, within these limits.  And seeds broadcast at most.
FILTER_WORDS, BROADCAST_SEEDS = (1 << 12, 1 << 18), 5_000_000


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits; none for NULL."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    return F.when(F.length(plain) > 0, F.split(plain, " ")).otherwise(F.array().cast("array<string>"))


def seeds(hashes: Column, masks: Sequence[Sequence[int]]) -> Column:
    """A hash for each word and mask: all words under the first mask, then all under the next.

    Where a mask reaches beyond the last word, the hash is of fewer words.
    """
    starts = F.sequence(F.lit(0), F.size(hashes) - 1)

    def under(number: int, mask: Sequence[int]) -> Column:
        return F.transform(starts, lambda i: F.xxhash64(F.lit(number), *[F.get(hashes, i + k) for k in mask]))

    each = [under(number, mask) for number, mask in enumerate(masks)]
    return F.when(F.size(hashes) > 0, F.concat(*each)).otherwise(F.array().cast("array<long>"))


def _hashed(texts: DataFrame, name: str) -> DataFrame:
    return texts.withColumn("hashes", F.transform(words(F.col(name)), lambda w: F.xxhash64(w)))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def longest_stretch(places: Column) -> Column:
    """The longest stretch with ENOUGH matches, as the numbers of its first and last match.

    ``places`` are the ascending places of the matching words in an item.  The
    stretch from match a to match b is dense enough if balance[b] + OF - ENOUGH
    >= balance[a], where balance[i] = OF * i - ENOUGH * places[i].  Both ends
    only move forward, so the work grows with the number of matches.
    """
    def search(v: Column) -> Column:
        def step(s: Column, _: Column) -> Column:
            first, last = s["first"], s["last"]
            # The best balance from here on tells whether a longer stretch has the same start.
            on = F.get(v["ahead"], F.size(v["ahead"]) - 1 - last) + (OF - ENOUGH) >= F.get(v["balance"], first)
            longer = F.get(v["places"], last) - F.get(v["places"], first) > (
                F.get(v["places"], s["to"]) - F.get(v["places"], s["from"]))
            state = lambda *values: F.struct(*[x.alias(n) for x, n in zip(values, ("first", "last", "from", "to"))])
            return (F.when(last >= F.size(v["places"]), s)
                    .when(on & longer, state(first, last + 1, first, last))
                    .when(on, state(first, last + 1, s["from"], s["to"]))
                    .otherwise(state(first + 1, last, s["from"], s["to"])))

        start = F.struct(*[F.lit(0).alias(n) for n in ("first", "last", "from", "to")])
        return F.aggregate(F.sequence(F.lit(1), 2 * F.size(v["places"])), start, step,
                           lambda s: F.struct(s["from"].alias("from"), s["to"].alias("to")))

    def with_best(v: Column) -> Column:
        ahead = F.aggregate(F.reverse(v["balance"]), F.array().cast("array<int>"),
                            lambda best, b: F.array_append(best, F.greatest(b, F.get(best, F.size(best) - 1))))
        return F.struct(v["places"].alias("places"), v["balance"].alias("balance"), ahead.alias("ahead"))

    balance = F.transform(places, lambda p, i: OF * i - ENOUGH * p)
    return _bound(F.struct(places.alias("places"), balance.alias("balance")), lambda v: _bound(with_best(v), search))


def _benchmark_seeds(items: DataFrame) -> tuple[DataFrame, list[Sequence[int]]]:
    """``item_id``, ``item_at`` and ``seed`` of every seed to look for, and all the masks behind them."""
    n = F.col("n_words")
    counts = [c for c, in items.where(F.size("item") < SPAN).select(F.size("item")).distinct().collect()]
    lengths = sorted({k for c in counts for k in ((c // 2, c - c // 2) if c >= HALVED else (c,))})
    masks = [*MASKS, *map(range, lengths)]
    span = F.get(F.lit([max(m) + 1 for m in masks]), F.col("mask"))
    half = F.floor(n / 2)
    own = F.when(F.col("mask") < len(MASKS), n >= SPAN).when(n < HALVED, span == n).otherwise(
        (n < SPAN) & (((F.col("item_at") == 0) & (span == half)) | ((F.col("item_at") == half) & (span == n - half))))
    hashed = items.select("item_id", F.size("item").alias("n_words"), F.posexplode(
        seeds(F.transform("item", lambda w: F.xxhash64(w)), masks)).alias("n", "seed"))
    return (hashed.withColumn("item_at", F.col("n") % n).withColumn("mask", F.floor(F.col("n") / n).cast("int"))
            .where(own & (F.col("item_at") + span <= n)).select("item_id", "item_at", "seed")), masks


def _one_of_three(hits: DataFrame) -> DataFrame:
    """One place for up to three in a row, since words may be off by DRIFT: the middle one, or of two the one with more seeds.

    Repeated words make an item fit at every place of a text.
    """
    in_order = Window.partitionBy("key", "item_id").orderBy("first_word")
    place = F.col("first_word")
    rows = hits.groupBy("key", "item_id", "first_word").agg(F.count("*").alias("seeds"))
    rows = rows.withColumn("run", place - F.row_number().over(in_order))
    rows = rows.withColumn("part", F.floor(
        (place - F.min("first_word").over(Window.partitionBy("key", "item_id", "run"))) / (2 * DRIFT + 1)))
    return rows.groupBy("key", "item_id", "run", "part").agg(
        F.when(F.count("*") == 2 * DRIFT + 1, F.min("first_word") + DRIFT)
        .otherwise(F.max_by("first_word", F.struct("seeds", -place))).alias("first_word"))


def overlaps(docs: DataFrame, benchmark: DataFrame, keep: list[str]) -> DataFrame:
    """Benchmark items that texts contain, whole or in part.

    Returns doc (a struct of the columns to keep), item_id, first_word (where
    the item starts in the text, or would start if it were whole, in words),
    n_matched, n_words and share of the item, and stretch_at, stretch_words
    and stretch_matched: where the longest matching stretch starts in the
    item, its words and how many of them match.  An item found at several
    places has a row for each, or for each three that follow one another.  NULL
    and empty texts contain nothing; repeated rows are each reported.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", words(F.col("text")).alias("item")).where(F.size("item") > 0).distinct()
    known, masks = _benchmark_seeds(items)
    known = materialize(known, fresh_dir(spark, "benchmark-seeds"))
    n_known = known.count()
    size = min(max(FILTER_WORDS[0], 1 << n_known.bit_length()), FILTER_WORDS[1])
    slot = lambda seed: F.shiftrightunsigned(seed, 6).bitwiseAND(size - 1).cast("int")
    bit = lambda seed: seed.bitwiseAND(63).cast("int")
    bits = dict(known.groupBy(slot(F.col("seed")).alias("slot")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(seed & 63 as int))"))).collect())
    # As text it becomes one constant, however large it is.
    passing = F.split(F.lit(",".join(str(bits.get(i, 0)) for i in range(size))), ",").cast("array<long>")

    key = F.xxhash64("text")
    hashed = _hashed(docs.select("text", key.alias("key")), "text").select("key", "hashes")
    own = hashed.select("key", F.size("hashes").alias("size"), seeds(F.col("hashes"), masks).alias("seeds"))
    # Few seeds pass, so few are turned into rows; the place of each stays with it.
    placed = F.filter(F.transform("seeds", lambda s, i: F.when(
        F.getbit(F.get(passing, slot(s)), bit(s)) == 1, F.struct(i.alias("n"), s.alias("seed")))), F.isnotnull)
    rows = own.select("key", "size", F.explode(placed).alias("s")).select(
        "key", (F.col("s.n") % F.col("size")).alias("at"), "s.seed")
    hits = rows.join(F.broadcast(known) if n_known <= BROADCAST_SEEDS else known, "seed").select(
        "key", "item_id", (F.col("at") - F.col("item_at")).alias("first_word"))
    # All that a text is compared with comes together, so that it is split once.
    hits = (_one_of_three(hits).groupBy("key", "item_id").agg(F.collect_list("first_word").alias("places"))
            .join(items, "item_id").groupBy(F.col("key").alias("hit_key"))
            .agg(F.collect_list(F.struct("item_id", "item", "places")).alias("hits")))
    hits = materialize(hits, fresh_dir(spark, "benchmark-hits"))

    texts = docs.select(F.struct(*keep).alias("doc"), "text", key.alias("key"))
    # Merged at any size, so that the work follows the input.
    beside = texts.join(hits.hint("merge"), F.col("key") == F.col("hit_key"))

    def matching(own: Column, item: Column, place: Column) -> Column:
        stands = lambda i, off: F.coalesce(F.get(item, i) == F.get(own, place + i + off), F.lit(False))
        near = lambda i: functools.reduce(Column.__or__, [stands(i, off) for off in range(-DRIFT, DRIFT + 1)])
        return F.filter(F.sequence(F.lit(0), F.size(item) - 1), near)

    def measured(hit: Column, at: Column) -> Column:
        found = at["found"]
        return _bound(longest_stretch(found), lambda s: F.struct(
            hit["item_id"].alias("item_id"), at["place"].alias("first_word"), F.size(found).alias("n_matched"),
            F.size(hit["item"]).alias("n_words"), (F.size(found) / F.size(hit["item"])).alias("share"),
            F.get(found, s["from"]).alias("stretch_at"),
            (F.get(found, s["to"]) - F.get(found, s["from"]) + 1).alias("stretch_words"),
            (s["to"] - s["from"] + 1).alias("stretch_matched")))

    def compared(own: Column, hit: Column) -> Column:
        n_words = F.size(hit["item"])
        at = F.transform(hit["places"], lambda p: F.struct(p.alias("place"), matching(own, hit["item"], p).alias("found")))
        # Only what can be enough is measured.
        likely = F.filter(at, lambda a: F.size(a["found"]) * OF >= F.least(n_words, F.lit(STRETCH)) * ENOUGH)
        return F.filter(F.transform(likely, lambda a: measured(hit, a)), lambda m: (
            m["stretch_words"] >= STRETCH) | (m["n_matched"] * OF >= m["n_words"] * ENOUGH))

    found = _bound(words(F.col("text")), lambda own: F.flatten(F.transform("hits", lambda h: compared(own, h))))
    return beside.select("doc", F.explode(found).alias("m")).select("doc", "m.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents whose texts contain no benchmark item or long part of one, with all their columns.

    Items under TELLING words drop nothing.  Repeated rows stay or go together.
    """
    found = overlaps(docs, benchmark.where(F.size(words(F.col("text"))) >= TELLING), ["text"])
    found = found.select(F.xxhash64("doc.text").alias("found")).distinct()
    found = materialize(found, fresh_dir(docs.sparkSession, "contaminated"))
    return docs.join(found, F.xxhash64(docs["text"]) == found["found"], "left_anti")
