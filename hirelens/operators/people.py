"""Operators over people, applications, emails, jobs and staff roles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions import blank, flag_loose, nonblank, spread_key, trim_space, utc_ts
from hirelens.operators.components import connected_components
from hirelens.operators.keys import Order, mark_first, pick_first
from hirelens.operators.lookups import Lookups


def normalize_profile_url(col="linkedin"):
    """Comparable lower-case profile URL.

    NULL, blank or 'undefined' (after trimming) gives NULL.  Raw text that
    starts with 'http' (case-sensitive, untrimmed) is trimmed and lower-cased;
    anything else also gets an 'https://' prefix.
    """
    raw = F.col(col) if isinstance(col, str) else col
    trimmed = trim_space(raw)
    return (F.when(raw.isNull() | trimmed.isin("", "undefined"), F.lit(None).cast("string"))
             .when(raw.startswith("http"), F.lower(trimmed))
             .otherwise(F.concat(F.lit("https://"), F.lower(trimmed))))


def main_email(emails: DataFrame) -> DataFrame:
    """(talent, main_email): the address of each person's newest email row.

    Newest by Created_Date, NULL last, ties by row id; a blank address still wins.
    """
    picked = pick_first(
        emails.withColumn("_ts", utc_ts("Created_Date")),
        ["talent"], [Order(F.col("_ts"), descending=True)], "_id", payload=("email",))
    return picked.select(F.col("talent").alias("_me_talent"), F.col("email").alias("main_email"))


def flag_talent_duplicates(talent: DataFrame, keys=("linkedin_link", "LinkedinMainID", "main_email")) -> DataFrame:
    """(_id, is_talent_duplicated) for rows of ``talent`` (one per person).

    For each key separately: a person is a duplicate when another person with
    the same non-blank key has a non-NULL creation time at or before theirs.
    People tied at the earliest time are all duplicates; a NULL time is never
    flagged and flags no one.  ``talent`` needs ``_id``, ``_ts`` and the keys.

    The keys are stacked into one (key kind, value) column, so the three
    tests run as one aggregate-and-join chain rather than three.
    """
    pairs = F.array(*[F.struct(F.lit(i).alias("k"), F.col(c).cast("string").alias("v")) for i, c in enumerate(keys)])
    rows = (talent.where(F.col("_ts").isNotNull())
                  .select("_id", "_ts", F.inline(pairs))
                  .where(nonblank("v")))
    # Per (kind, value): the earliest time and how many people share it.
    first = (rows.groupBy("k", "v", "_ts").agg(F.count(F.lit(1)).alias("_n"))
                 .groupBy("k", "v").agg(F.min(F.struct("_ts", "_n")).alias("_m"))
                 .select(F.col("k").alias("_fk"), F.col("v").alias("_fv"), F.col("_m._ts").alias("_min_ts"),
                         F.col("_m._n").alias("_min_n")))
    hit = (rows.join(first, (F.col("k") == F.col("_fk")) & (F.col("v") == F.col("_fv")))
               .where((F.col("_ts") > F.col("_min_ts")) | (F.col("_min_n") >= 2))
               .select(F.col("_id").alias("_dup_id")).distinct()
               .withColumn("_dup", F.lit(True)))
    return (talent.select("_id").join(hit, F.col("_id") == F.col("_dup_id"), "left")
                  .select("_id", F.coalesce("_dup", F.lit(False)).alias("is_talent_duplicated")))


def flag_email_duplicates(emails: DataFrame) -> DataFrame:
    """(_id, is_email_duplicated): per exact non-blank address, all but the newest."""
    ranked = mark_first(
        emails.where(nonblank("email")).select("_id", "email", utc_ts("Created_Date").alias("_ts")),
        ["email"], [Order(F.col("_ts"), descending=True)], "_id", "_newest")
    flags = ranked.select(F.col("_id").alias("_e_id"), (~F.col("_newest")).alias("_dup"))
    return (emails.select("_id").join(flags, F.col("_id") == F.col("_e_id"), "left")
                  .select("_id", F.coalesce("_dup", F.lit(False)).alias("is_email_duplicated")))


def flag_candidate_duplicates(candidates: DataFrame, talent: DataFrame) -> DataFrame:
    """(_id, is_candidate_duplicated): repeat applications to one job by profile URL.

    Groups by the raw Job and the person's raw profile URL (NULLs group
    together); every application after the earliest is a duplicate unless its
    own ``linkedin`` is blank.
    """
    urls = talent.select(F.col("_id").alias("_t_id"), F.col("linkedin").alias("_t_url"))
    # Blank person references never match; spreading them keeps them out of one join partition.
    has_talent = nonblank("Talent")
    base = (candidates.select("_id", "Job", "Talent", "linkedin", utc_ts("Created_Date").alias("_ts"))
                      .join(urls, (spread_key(F.when(has_talent, F.col("Talent")), "_id") == F.col("_t_id")) & has_talent,
                            "left"))
    ranked = mark_first(base, ["Job", "_t_url"], [Order(F.col("_ts"))], "_id", "_first")
    return ranked.select("_id", (~F.col("_first") & ~blank("linkedin")).alias("is_candidate_duplicated"))


def assign_ats_id(jobs: DataFrame) -> DataFrame:
    """(_id, job_ats_id): only the newest job (by day) among jobs sharing an atsID keeps it."""
    day = F.substring("Created_Date", 1, 10).try_cast("date")
    base = jobs.select("_id", "atsID", day.alias("_day"))
    ranked = mark_first(base.where(nonblank("atsID")), ["atsID"], [Order(F.col("_day"), True, "date")],
                        "_id", "_newest")
    keep = ranked.where("_newest").select(F.col("_id").alias("_a_id"), F.col("atsID").alias("job_ats_id"))
    return base.join(keep, F.col("_id") == F.col("_a_id"), "left").select("_id", "job_ats_id")


def current_roles(events: DataFrame, lookups: Lookups, role_change_type: str) -> DataFrame:
    """(user_id, role_current, sub_role_current) from the latest role-change event.

    ``events`` are the raw events, deleted ones included; copies change nothing.  Latest by
    Created_Date (unparsable last), ties by event id descending; one row per
    ``who_event_created_for``, NULL included.
    """
    changes = (events.join(lookups.type_id("EventType", role_change_type),
                           F.col("event_type") == F.col("_type_id"), "left_semi")
                     .where(nonblank("new_role"))
                     .withColumn("_ts", utc_ts("Created_Date")))
    latest = changes.groupBy("who_event_created_for").agg(
        F.max(F.struct(F.col("_ts").isNotNull().alias("_has"), "_ts", "_id", "new_role", "new_sub_role")).alias("_l"))
    latest = latest.select(F.col("who_event_created_for").alias("user_id"),
                           F.col("_l.new_role").alias("_role"), F.col("_l.new_sub_role").alias("_sub"))
    latest = lookups.decode(latest, "_role", "Roles", "role_current")
    latest = lookups.decode(latest, "_sub", "sub_roles", "sub_role_current")
    return latest.select("user_id", "role_current", "sub_role_current")


def flag_ai_candidates(candidates: DataFrame, raw_events: DataFrame, lookups: Lookups,
                       ai_type: str) -> DataFrame:
    """(candidate_id, is_candidate_createdby_ai): a raw event of the AI-sourced
    type with a loosely true AI flag exists for the candidate (deleted events count)."""
    ai = (raw_events.where(flag_loose("AI") & F.col("Candidate").isNotNull())
                    .join(lookups.type_id("EventType", ai_type), F.col("event_type") == F.col("_type_id"),
                          "left_semi")
                    .select(F.col("Candidate").alias("_ai_cand")).distinct()
                    .withColumn("_ai", F.lit(True)))
    return (candidates.select(F.col("_id").alias("candidate_id"))
                      .join(ai, F.col("candidate_id") == F.col("_ai_cand"), "left")
                      .select("candidate_id", F.coalesce("_ai", F.lit(False)).alias("is_candidate_createdby_ai")))


def talent_identities(talent: DataFrame) -> DataFrame:
    """The person behind each record: records that share a profile URL, profile id or main email, also through others.

    Returns talent_id, person_id (the smallest talent_id of the person) and
    records.  Each shared value links its records to the smallest of them.
    """
    keys = F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("value"))
                               for c in ("linkedin_link", "LinkedinMainID", "main_email")]))
    rows = talent.select("talent_id", keys.alias("k")).select("talent_id", "k.*").where(nonblank("value"))
    smallest = rows.groupBy("kind", "value").agg(F.min("talent_id").alias("first"))
    persons = connected_components(rows.join(smallest, ["kind", "value"]).select("talent_id", "first"))
    out = talent.select("talent_id").join(persons, F.col("talent_id") == F.col("node"), "left").select(
        "talent_id", F.coalesce("component", "talent_id").alias("person_id"))
    counts = out.groupBy(F.col("person_id").alias("_p")).agg(F.count(F.lit(1)).alias("records"))
    return out.join(counts, F.col("person_id") == F.col("_p")).select("talent_id", "person_id", "records")
