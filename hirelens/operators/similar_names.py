"""People whose names differ by one typing error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions import trim_space

#: Shorter names are too often close by chance.
LEAST_CHARACTERS = 8


def comparable_name(col="full_name"):
    """Lower case, trimmed, with single spaces."""
    return F.regexp_replace(trim_space(F.lower(col)), r"[\s\p{Z}]+", " ")


def _with_one_left_out(names: DataFrame) -> DataFrame:
    """Each name as it is (``position`` 0) and with each of its characters left out, as hashes."""
    places = names.select("name_id", "name", F.explode(F.sequence(F.lit(0), F.length("name"))).alias("position"))
    rest = F.expr("if(position = 0, name, concat(left(name, position - 1), substr(name, position + 1)))")
    return places.select(F.md5(rest).alias("rest"), "name_id", "position", F.expr(
        "if(position = 0, '', substr(name, position, 1))").alias("character"))


def similar_name_pairs(names: DataFrame) -> DataFrame:
    """``first_id`` and ``second_id`` of names (name_id, name; each name once) that are one typing error apart.

    An error is a character added, missing or replaced, or two neighbours
    swapped.  Two such names are equal once the right character is left out of
    one or both, so they meet in an equality join, and the places of these
    characters tell a single error from two.  The names that meet under one key
    differ in one place, so no key gathers many of them.
    """
    a = _with_one_left_out(names)
    b = a.select("rest", *[F.col(c).alias(f"other_{c}") for c in ("name_id", "position", "character")])
    one_longer = (F.col("position") == 0) & (F.col("other_position") > 0)
    both = (F.col("position") > 0) & (F.col("name_id") < F.col("other_name_id"))
    replaced = both & (F.col("position") == F.col("other_position"))
    swapped = (both & (F.abs(F.col("position") - F.col("other_position")) == 1)
               & (F.col("character") == F.col("other_character")))
    return (a.join(b, "rest").where(one_longer | replaced | swapped)
            .select(F.col("name_id").alias("first_id"), F.col("other_name_id").alias("second_id")).distinct())


def similar_people(talent: DataFrame, identities: DataFrame) -> DataFrame:
    """Pairs of people whose names are one typing error apart, and whether they are already linked.

    ``identities`` gives the ``person_id`` of each ``talent_id``.  Equal names
    are compared once, however many people share them.
    """
    people = (talent.select("talent_id", comparable_name().alias("name")).where(F.length("name") >= LEAST_CHARACTERS)
              .withColumn("name_id", F.md5("name")).join(identities.select("talent_id", "person_id"), "talent_id"))
    pairs = similar_name_pairs(people.select("name_id", "name").distinct())

    def side(name_id, prefix):
        return people.select(F.col("name_id").alias(name_id), F.struct("talent_id", "name", "person_id").alias(prefix))

    both = pairs.join(side("first_id", "x"), "first_id").join(side("second_id", "y"), "second_id")
    a, b = F.least("x", "y"), F.greatest("x", "y")
    return both.select(a.talent_id.alias("talent_a"), b.talent_id.alias("talent_b"), a.getField("name").alias("name_a"),
                       b.getField("name").alias("name_b"), (a.person_id == b.person_id).alias("linked"))
