"""City and country from free-text addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions import trim_space


def address_parts(col="location_address"):
    """The parts between commas, trimmed, without empty ones."""
    return F.filter(F.transform(F.split(col, ","), trim_space), lambda p: p != "")


def talent_locations(talent: DataFrame) -> DataFrame:
    """``talent_id``, ``location_city`` and ``location_country`` of every row of ``talent`` (one per person).

    Addresses of two or more parts start with the city and end with the
    country.  They also tell what a lone part is: a country if one of them ends
    in it, else a city in the country where most of those that start with it
    end (on a tie the first by name).  Letter case doesn't matter for that.
    """
    rows = talent.select(F.col("_id").alias("talent_id"), address_parts().alias("parts"))
    full = rows.where(F.size("parts") > 1).select(
        F.lower(F.element_at("parts", 1)).alias("city"), F.element_at("parts", -1).alias("country"))
    full = full.groupBy("city", F.lower("country").alias("key")).agg(
        F.count("*").alias("n"), F.min("country").alias("spelling"))
    countries = full.select(F.col("key").alias("lone")).distinct().withColumn("is_country", F.lit(True))
    cities = full.groupBy(F.col("city").alias("lone")).agg(
        F.min(F.struct(-F.col("n"), "key", "spelling")).getField("spelling").alias("found_country"))
    known = countries.join(cities, "lone", "full")
    lone = F.when(F.size("parts") == 1, F.lower(F.element_at("parts", 1)))
    # Full addresses get a key of their own that matches nothing, so they spread over the join.
    out = rows.withColumn("lone", F.coalesce(lone, F.concat(F.lit(","), "talent_id"))).join(known, "lone", "left")
    first, last = F.try_element_at("parts", F.lit(1)), F.try_element_at("parts", F.lit(-1))
    is_lone = F.size("parts") == 1
    return out.select(
        "talent_id", F.when(~is_lone | F.col("is_country").isNull(), first).alias("location_city"),
        F.when(~is_lone | F.col("is_country"), last).otherwise(F.col("found_country")).alias("location_country"))
