"""Near-duplicates by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's
shingles, so similar texts differ in few bits.  Fingerprints that differ in at
most three of five blocks agree in two, which brings candidates together.
Among candidates, a table of distances to fixed reference fingerprints rules
out most pairs: two fingerprints are at least as far apart as their distances
to any reference differ.  What is left is compared bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.texts import per_text
from hirelens.operators.components import connected_components
from hirelens.session import fresh_dir, materialize

SHINGLE, MAX_BITS, SEED = 3, 3, 42
#: First bit and width of the blocks of a fingerprint: two more than the bits that may differ.
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
#: Reference fingerprints of the distance table.
PIVOTS = np.random.default_rng(SEED).integers(0, 2**64, 24, dtype=np.uint64)
#: Fingerprints compared in one task; larger buckets are compared part by part.
BUCKET = 20_000
VOTES_AT_ONCE = 100_000


def fingerprint(text: str) -> int:
    """The SimHash of a text's shingles, ASCII letters in lower case; 0 without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(SHINGLE))) if len(words) >= SHINGLE else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], np.uint64)
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), VOTES_AT_ONCE):
        part = hashes[i:i + VOTES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def signed(number: int) -> int:
    """The same 64 bits as Spark's long."""
    return number - (1 << 64) if number >> 63 else number


def linked(prints: np.ndarray) -> list[tuple[int, int]]:
    """(one of its group, fingerprint) for all that link to others, directly or through some.

    Each fingerprint is compared with those that no group has taken yet, so a
    dense group costs little more than its size.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    rest, found = np.arange(len(prints)), []
    while len(rest) > 1:
        root, queue, rest = rest[0], [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            near = rest
            for pivot in range(0, len(PIVOTS), 8):
                apart = np.abs(table[near, pivot:pivot + 8] - table[one, pivot:pivot + 8]).max(axis=1)
                near = near[apart <= MAX_BITS]
            near = near[np.bitwise_count(prints[near] ^ prints[one]) <= MAX_BITS]
            if len(near):
                queue += near.tolist()
                found += [(root, i) for i in near.tolist()]
                rest = rest[~np.isin(rest, near)]
    return [(int(prints[a]), int(prints[b])) for a, b in found]


def _block_pairs() -> Column:
    """For each two blocks, their number and bits."""
    bits = [F.shiftrightunsigned("print", start).bitwiseAND((1 << width) - 1) for start, width in BLOCKS]
    return F.array(*[F.shiftleft(F.lit(n).cast("long"), 32).bitwiseOR(F.shiftleft(bits[i], 13)).bitwiseOR(bits[j])
                     for n, (i, j) in enumerate(combinations(range(len(BLOCKS)), 2))])


def links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join all fingerprints within MAX_BITS of each other into the right groups.

    ``prints`` has the distinct fingerprints as ``print``.  A bucket of many
    fingerprints is split into parts, and each two parts meet in a task.
    """
    spark = prints.sparkSession
    rows = prints.select(F.explode(_block_pairs()).alias("bucket"), "print")
    counts = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select(
        "bucket", F.ceil(F.col("n") / BUCKET).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: F.least(part, other) * F.col("parts") + F.greatest(part, other))
    dealt = rows.join(counts, "bucket").select("bucket", F.explode(meets).alias("cell"), "print")

    def run(frames):
        f = pd.concat(frames, ignore_index=True) if (frames := list(frames)) else None
        if f is None or f.empty:
            return
        prints = f["print"].to_numpy(np.int64).view(np.uint64)
        changed = (f["bucket"].diff() != 0) | (f["cell"].diff() != 0)
        starts = np.flatnonzero(changed)
        found = [pair for a, b in zip(starts, [*starts[1:], len(f)]) if b - a > 1 for pair in linked(prints[a:b])]
        if found:
            yield pd.DataFrame(np.array(found, np.uint64).view(np.int64), columns=["a", "b"])

    return (dealt.repartition("bucket", "cell").sortWithinPartitions("bucket", "cell")
            .mapInPandas(run, "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint and the group of near-duplicates it belongs to.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id reachable through links of at most MAX_BITS differing bits.  Texts
    without words have fingerprint 0 and are linked like any other.  Equal
    fingerprints are compared once, however many documents have them.
    """
    spark = docs.sparkSession
    prints = per_text(docs, lambda texts: [(signed(fingerprint(t)),) for t in texts], "print long")
    prints = materialize(prints, fresh_dir(spark, "simhash"))
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    groups = materialize(connected_components(links(first.select("print"))), fresh_dir(spark, "simhash-groups"))
    group = F.coalesce("component", "print")
    of_print = first.join(groups, first["print"] == groups["node"], "left").select("print", "first",
                                                                                  group.alias("group"))
    smallest = of_print.groupBy("group").agg(F.min("first").alias("component_id"))
    labels = of_print.join(smallest, "group").select("print", "component_id")
    return prints.join(labels, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                                               "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns.

    Rows are numbered first, so repeated rows and ids are told apart.
    """
    numbered = docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row"))
    numbered = materialize(numbered, fresh_dir(docs.sparkSession, "simhash-documents"))
    groups = near_duplicates(numbered.select(F.col("row").alias("doc_id"), "doc.text"))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row"))
    return numbered.join(kept, "row", "left_semi").select("doc.*")
