"""Operators over the hiring event log.

The order is the one the event fact needs: de-duplicate landed copies, flag
repeated events, drop deleted ones, resolve keys through the candidate,
credit the first recruiter, attach message versions and flag engagement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.config import Settings
from hirelens.functions import nonblank, nullif_blank, spread_key, utc_day, utc_ts
from hirelens.operators.keys import Order, mark_first, pick_first

# Columns of the raw log that the event fact reads (Content only feeds the
# delete test, so it is reduced to a flag before any shuffle).
EVENT_COLUMNS = (
    "_id", "Candidate", "talent", "job", "event_type", "moved_to_stage", "who_created_event",
    "who_event_created_for", "Automation_flow", "Automation_step", "duxsoupMessage", "Nylas_email",
    "AI", "external_recruiter", "not_fit", "not_fit_reason", "Ai_Search", "ats_creation_time",
    "Created_Date",
)

# Outreach sent types and the response types that mark them replied / read.
SENT_RULES = {
    "Email Sent": ("Email Replied", "Email Read"),
    "Linkedin Sent Contact": ("Linkedin Responded", "Linkedin Connected"),
    "Message sent": ("Linkedin Responded", None),
    "Linkedin inMail sent": ("Linkedin inMail received", None),
}


def deleted_flag(settings: Settings):
    """TRUE when Content is the delete marker or archived is exactly 'True'."""
    return (F.col("Content").eqNullSafe(settings.delete_marker) | F.col("archived").eqNullSafe("True"))


def event_time():
    """``ats_creation_time`` when it parses, else ``Created_Date``."""
    return F.coalesce(utc_ts("ats_creation_time"), utc_ts("Created_Date"))


def distinct_events(raw: DataFrame, settings: Settings, columns=EVENT_COLUMNS) -> DataFrame:
    """Landed copies removed (rows equal in ``_id`` are copies), with ``is_deleted``.

    ``event_time`` is ``ats_creation_time`` when it parses, else ``Created_Date``.
    One hash ``distinct`` over the log; Content is reduced to the delete flag
    before anything moves.  Copies share their ``_id``, so rows move once, by
    ``_id``, and later joins on it find them in place.
    """
    rows = raw.select(*columns, deleted_flag(settings).alias("is_deleted")).repartition("_id").distinct()
    return rows.withColumn("event_time", event_time())


def _duplicate_group() -> list:
    """Of the events that agree in these, all but the earliest are duplicates."""
    return ["talent", "job", "event_type", utc_day("event_time").alias("_day")]


def active_days(log: DataFrame) -> DataFrame:
    """(user_id, day): the UTC days on which live events that are no duplicates were created for each user.

    Those events are the first of their groups, so the raw ``log`` gives them
    as it is; see ``flag_event_duplicates``.
    """
    first = pick_first(log, _duplicate_group(), [Order(F.col("event_time"))], "_id",
                       payload=("who_event_created_for", "is_deleted", "event_time"))
    return drop_deleted_events(first).select(
        F.col("who_event_created_for").alias("user_id"), utc_day("event_time").alias("day")).distinct()


def flag_event_duplicates(events: DataFrame, log: DataFrame | None = None) -> DataFrame:
    """``is_event_duplicated``: per raw (talent, job, event_type, UTC day), all but the earliest.

    Raw text keys, NULL and '' each a group of their own, deleted rows included.
    The earliest are looked for in ``log`` (default: ``events``), which may hold
    copies: the raw log gives them without its other columns.
    """
    grouped = mark_first(
        events,
        group=_duplicate_group(),
        orders=[Order(F.col("event_time"))],
        id_col="_id",
        flag="_first_of_day",
        source=log,
    )
    return grouped.withColumn("is_event_duplicated", ~F.col("_first_of_day")).drop("_first_of_day")


def drop_deleted_events(events: DataFrame) -> DataFrame:
    return events.where(~F.col("is_deleted"))


#: Where ``gather_by_candidate`` has put a row: its candidate, or a place of its own without one.
PLACE = "_place"


def _place():
    return spread_key(nullif_blank("Candidate"), "_id").alias(PLACE)


def _candidate_key(events: DataFrame):
    """What joins by candidate match, so that gathered rows stay where they are."""
    return F.col(PLACE) if PLACE in events.columns else spread_key("candidate_id", "_id")


def gather_by_candidate(events: DataFrame, log: DataFrame, messages: DataFrame) -> DataFrame:
    """The events of each candidate in one place, each once, with duplicate flag and message version.

    Copies share their id and candidate, so one shuffle of the whole rows serves
    to drop them and for every later join by candidate.  The flag and the version
    are found from a few columns of ``log``, which may hold copies and holds
    deleted events too, and move to their event in the same shuffle.
    See ``flag_event_duplicates`` and ``attach_message_version``.
    """
    version = "automation_message_version_id"
    rows = events.select("_id", _place(), F.struct(*[c for c in events.columns if c != "_id"]).alias("_row"))
    first = pick_first(log, _duplicate_group(), [Order(F.col("event_time"))], "_id", payload=("Candidate",))
    first = first.select("_id", _place(), F.lit(True).alias("_first"))
    sent = log.where(nonblank("duxsoupMessage") | nonblank("Nylas_email")).select(
        "_id", _place(), "duxsoupMessage", "Nylas_email")
    versions = attach_message_version(sent, messages).where(F.col(version).isNotNull()).select("_id", PLACE, version)
    gathered = (rows.unionByName(first, allowMissingColumns=True).unionByName(versions, allowMissingColumns=True)
                .repartition(PLACE).groupBy(PLACE, "_id")
                .agg(F.max("_row").alias("_row"), F.max("_first").alias("_first"), F.max(version).alias(version)))
    return gathered.where(F.col("_row").isNotNull()).select(
        PLACE, "_id", "_row.*", version, F.col("_first").isNull().alias("is_event_duplicated"))


def resolve_event_keys(events: DataFrame, candidates: DataFrame) -> DataFrame:
    """candidate_id, talent_id, job_id and date_created of every event.

    Blank talent or job falls back to the candidate's; a candidate job of ''
    becomes '--None--'.  ``candidates`` is the candidate snapshot.
    """
    cand = candidates.select(F.col("_id").alias("_c_id"), F.col("Talent").alias("_c_talent"),
                             F.col("Job").alias("_c_job"))
    ev = events.withColumn("candidate_id", nullif_blank("Candidate"))
    cond = (_candidate_key(ev) == F.col("_c_id")) & F.col("candidate_id").isNotNull()
    joined = ev.join(cand, cond, "left")
    return (joined
            .withColumn("talent_id", F.when(nonblank("talent"), F.col("talent")).otherwise(F.col("_c_talent")))
            .withColumn("job_id", F.when(nonblank("job"), F.col("job"))
                        .when(F.col("_c_id").isNotNull(),
                              F.when(F.col("_c_job") == "", F.lit("--None--")).otherwise(F.col("_c_job"))))
            .withColumn("date_created", F.col("event_time"))
            .drop("_c_id", "_c_talent", "_c_job"))


def _first_creators(events: DataFrame, key: str, id_col: str = "_id") -> DataFrame:
    """(_ft_key, _ft_who): the creator of the first event of each ``key``; see ``first_touch``."""
    creators = events.where(nonblank("who_created_event") & nonblank(key))
    first = pick_first(creators, [key], [Order(F.col("date_created"))], id_col, payload=("who_created_event",))
    return first.select(F.col(key).alias("_ft_key"), F.col("who_created_event").alias("_ft_who"))


def first_touch_of_candidate(events: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """``who_created_event_first`` as the candidate alone gives it, from the events of ``source`` (default: ``events``)."""
    first = _first_creators(events if source is None else source, "candidate_id")
    # The same key expression as the candidate join in resolve_event_keys, so the
    # event rows are not shuffled again when both joins are shuffle joins.
    cond = (_candidate_key(events) == F.col("_ft_key")) & F.col("candidate_id").isNotNull()
    return events.join(first, cond, "left").withColumnRenamed("_ft_who", "who_created_event_first").drop("_ft_key")


def without_first_touch():
    """Events whose candidate gave no first creator, but whose talent may."""
    return F.col("who_created_event_first").isNull() & F.coalesce(nonblank("talent_id"), F.lit(False))


def talent_first_touch(open_rows: DataFrame, events: DataFrame, id_col: str = "_id") -> DataFrame:
    """``who_created_event_first`` of some events, as the talent gives it over all ``events``."""
    first = _first_creators(events, "talent_id", id_col)
    return open_rows.join(first, F.col("talent_id") == F.col("_ft_key"), "left").withColumn(
        "who_created_event_first", F.col("_ft_who")).drop("_ft_key", "_ft_who")


def first_touch_of_talent(events: DataFrame) -> DataFrame:
    """Fill ``who_created_event_first`` where the candidate gave none; only those rows are joined."""
    filled = talent_first_touch(events.where(without_first_touch()), events)
    return events.where(~without_first_touch()).unionByName(filled)


def first_touch(events: DataFrame) -> DataFrame:
    """``who_created_event_first``: the candidate's first creator, else the talent's.

    A creator is a non-blank ``who_created_event``; first by date_created
    (NULL last), then event id.
    """
    return first_touch_of_talent(first_touch_of_candidate(events))


def attach_message_version(events: DataFrame, messages: DataFrame) -> DataFrame:
    """``automation_message_version_id``: the email message's version when one
    matches (even a NULL version), else the LinkedIn message's.

    Events without a message are not joined, those with one message once.
    """
    li = messages.select(F.col("_id").alias("_li_id"), F.col("version").alias("_li_version"))
    em = messages.select(F.col("_id").alias("_em_id"), F.col("version").alias("_em_version"))
    li_ok, em_ok = nonblank("duxsoupMessage"), nonblank("Nylas_email")
    name = "automation_message_version_id"
    none = events.where(~li_ok & ~em_ok).withColumn(name, F.lit(None).cast("string"))
    message = F.when(em_ok, F.col("Nylas_email")).otherwise(F.col("duxsoupMessage"))
    one = events.where(li_ok != em_ok).join(li, message == F.col("_li_id"), "left").withColumn(name, F.col("_li_version"))
    version = F.when(F.col("_em_id").isNotNull(), F.col("_em_version")).otherwise(F.col("_li_version"))
    both = (events.where(li_ok & em_ok)
            .join(li, F.col("duxsoupMessage") == F.col("_li_id"), "left")
            .join(em, F.col("Nylas_email") == F.col("_em_id"), "left").withColumn(name, version))
    return none.unionByName(one.drop("_li_id", "_li_version")).unionByName(
        both.drop("_li_id", "_li_version", "_em_id", "_em_version"))


RESPONSE_TYPES = tuple(sorted({t for rule in SENT_RULES.values() for t in rule if t}))


def flag_engagement(events: DataFrame, type_col: str = "event_type", responses: DataFrame | None = None) -> DataFrame:
    """``automation_is_message_read`` / ``_replied`` of sent outreach.

    The key is (candidate_id, raw Automation_flow, raw Automation_step), all
    non-NULL; time order is ignored.  Values are TRUE or NULL.  Response
    events are looked up in ``responses`` (default: ``events`` itself), so a
    slice of the log can be flagged against the whole log.
    """
    keys = ["candidate_id", "Automation_flow", "Automation_step"]
    source = events if responses is None else responses
    responses = RESPONSE_TYPES
    key_ok = F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull() & F.col(keys[2]).isNotNull()
    has = source.where(key_ok & F.col(type_col).isin(*responses)).groupBy(*keys).agg(*[
        F.max(F.when(F.col(type_col) == t, True)).alias(f"_has_{i}") for i, t in enumerate(responses)
    ])
    # One row per candidate, so that events stay where the other joins by candidate have put them.
    has = has.groupBy(F.col(keys[0]).alias("_k0")).agg(F.collect_list(F.struct(
        F.col(keys[1]).alias("flow"), F.col(keys[2]).alias("step"), *[f"_has_{i}" for i in range(len(responses))])).alias("_had"))
    out = events.join(has, (_candidate_key(events) == F.col("_k0")) & F.col(keys[0]).isNotNull(), "left")
    same = F.filter("_had", lambda h: (h["flow"] == F.col(keys[1])) & (h["step"] == F.col(keys[2])))
    out = out.withColumn("_hit", F.get(same, F.lit(0)))
    has_col = {t: F.coalesce(F.col(f"_hit._has_{i}"), F.lit(False)) for i, t in enumerate(responses)}
    replied = F.lit(None).cast("boolean")
    read = F.lit(None).cast("boolean")
    for sent, (reply_type, read_type) in SENT_RULES.items():
        is_sent = F.col(type_col) == sent
        rep = has_col[reply_type]
        replied = F.when(is_sent & rep, True).otherwise(replied)
        if read_type:
            read = F.when(is_sent & (has_col[read_type] | rep), True).otherwise(read)
    return (out.withColumn("automation_is_message_read", read)
               .withColumn("automation_is_message_replied", replied)
               .drop("_k0", "_had", "_hit"))
