"""Finding secrets in texts by many rules, most of which few texts have to be read for.

An index lists the texts in which each trigram occurs that some rule needs.
Every rule's regular expression gives a query on trigrams.  It is answered by
intersecting and uniting their lists, and only the texts that are left are
searched with the expression itself.  Rules that need no
trigram are applied to every text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.trigrams import trigram_query
from hirelens.session import fresh_dir, materialize


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""
    kind: str
    pattern: str
    least: int = 1
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: Keys whose issuers give them a fixed beginning.
MORE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)
RULES = BASE_RULES + MORE_RULES
#: Postings in one part of the index, about.
PART_POSTINGS = 1_000_000
#: Tasks that share the copies of one text.
SPREAD = 16
SPAN = "array<struct<start: int, kind: int, end: int>>"


def _joined(items: Column, value: Callable[[Column], Column], join: Callable[[Column, Column], Column]) -> Column:
    """The posting lists that ``value`` gives for some items, joined up."""
    return F.aggregate(F.slice(items, 2, F.size(items)), value(items[0]), lambda keys, item: join(keys, value(item)))


def _matching(query: Column, lists: Column) -> Column:
    """The texts that satisfy a query, from the posting lists of one part of the index."""
    listed = lambda trigram: F.coalesce(lists[trigram], F.array().cast("array<bigint>"))
    alternative = lambda trigrams: _joined(trigrams, listed, F.array_intersect)
    clause = lambda alternatives: _joined(alternatives, alternative, F.array_union)
    return _joined(query, clause, F.array_intersect)


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Posting lists: ``part``, ``trigram`` and ``keys``, the hashes of the part's texts that hold it.

    Texts are dealt to parts by their hash, so that copies count once and no
    list outgrows a task.
    """
    lower = docs.select(F.xxhash64("text").alias("key"), F.lower("text").alias("lower"))
    found = F.array_compact(F.array(*[F.when(F.contains("lower", F.lit(t)), t) for t in trigrams]))
    postings = materialize(lower.select("key", F.explode(found).alias("trigram")),
                           fresh_dir(docs.sparkSession, "trigram-postings"))
    parts = postings.count() // PART_POSTINGS + 1
    return postings.groupBy(F.pmod("key", F.lit(parts)).alias("part"), "trigram").agg(
        F.collect_set("key").alias("keys"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``key`` (a hash of the text) and ``rules``, the places of the indexed rules that may match it."""
    queries = {i: q for i, r in enumerate(rules) if (q := trigram_query(r.pattern))}
    needed = sorted({t for q in queries.values() for clause in q for alternative in clause for t in alternative})
    lists = trigram_index(docs, needed).groupBy("part").agg(
        F.map_from_entries(F.collect_list(F.struct("trigram", "keys"))).alias("lists"))
    asked = F.array(*[F.struct(F.lit(i).alias("rule"), F.lit([[sorted(a) for a in clause] for clause in q]).alias("query"))
                      for i, q in queries.items()])
    return (lists.select("lists", F.inline(asked))
            .select("rule", F.explode(_matching(F.col("query"), F.col("lists"))).alias("key"))
            .groupBy("key").agg(F.collect_set("rule").alias("rules")))


def _spans(text: Column, place: int, rule: Rule) -> Column:
    """Where a rule matches, in code points.

    The pieces between matches and the matches themselves alternate, so their
    lengths add up to the positions.
    """
    pattern = F.lit(rule.pattern)
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    measured = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else hits
    steps = F.arrays_zip(F.transform(F.split(text, rule.pattern, -1), F.char_length).alias("gap"),
                         F.transform(hits, F.char_length).alias("size"),
                         F.transform(measured, F.char_length).alias("measured"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + F.coalesce(piece["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(place).alias("kind"), end.alias("end"))
        more = F.when(piece["measured"] >= rule.least, F.array(span)).otherwise(F.array().cast(SPAN))
        return F.struct(end.alias("at"), F.concat(state["found"], more).cast(SPAN).alias("found"))

    return F.when(F.regexp_like(text, pattern), F.aggregate(steps, empty, step, lambda s: s["found"]))


def find_secrets(docs: DataFrame, keep: list[str], rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc`` (a struct of the columns to keep) and the ``secrets`` of every text.

    A secret has start and end in code points, end exclusive, and the place of
    its rule as kind; they are ordered by start, then kind.  NULL and empty
    texts have none.  Repeated rows all stay.
    """
    indexed = candidates(docs, rules).select(F.col("key").alias("found_key"), "rules", F.explode(
        F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("found_share"))
    rows = docs.select(F.struct(*keep).alias("doc"), "text", F.xxhash64("text").alias("key"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).alias("share"))
    joined = rows.join(indexed, (F.col("key") == F.col("found_key")) & (F.col("share") == F.col("found_share")), "left")
    text = F.col("text")
    spans = [_spans(text, i, r) if not trigram_query(r.pattern) else
             F.when(F.array_contains("rules", i), _spans(text, i, r)) for i, r in enumerate(rules)]
    none = F.array().cast(SPAN)
    return joined.select("doc", F.array_sort(F.concat(*[F.coalesce(s, none) for s in spans])).alias("secrets"))


def secret_digests(docs: DataFrame, rules: tuple[Rule, ...] = RULES, base: int = len(BASE_RULES)) -> DataFrame:
    """Numbers and lists of the secrets in every text.

    Returns doc_id, n_KIND for each of the first ``base`` rules, base_sha256 (the
    digest of the list of their spans) and spans (the list of all).  A span
    reads ``kind:start:end``.
    """
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    secrets = F.col("secrets")

    def count(place: int) -> Column:
        return F.size(F.filter(secrets, lambda s: s["kind"] == place)).cast("long")

    return find_secrets(docs, ["doc_id"], rules).select(
        "doc.doc_id", *[count(i).alias(f"n_{r.kind}") for i, r in enumerate(rules[:base])],
        F.sha2(listed(F.filter(secrets, lambda s: s["kind"] < base)).cast("binary"), 256).alias("base_sha256"),
        listed(secrets).alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with every secret in their texts replaced by ``mask``; n_chars follows the new text."""
    text, secrets = F.col("doc.text"), F.col("secrets")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    cut = lambda a, b: F.substring(text, a + 1, b - a)

    def step(state: Column, s: Column) -> Column:
        # A span within what is already masked only widens the mask.
        new = F.when(s["start"] >= state["at"], F.concat(state["out"], cut(state["at"], s["start"]), F.lit(mask)))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.coalesce(new, state["out"]).alias("out"))

    masked = F.when(F.size(secrets) > 0, F.aggregate(secrets, start, step, lambda s: F.concat(
        s["out"], cut(s["at"], F.char_length(text))))).otherwise(text)
    new = {"text": F.col("masked")}
    if "n_chars" in docs.columns:
        length = F.char_length("masked").cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(F.size(secrets) > 0, length).otherwise(F.col("doc.n_chars"))
    return find_secrets(docs, docs.columns).select("doc", "secrets", masked.alias("masked")).select(
        *[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
