"""The ten cleaned model tables.

``Models`` wires the operators over one set of raw tables.  Each model is
built on first use and materialised once (written as Parquet under the
session's shared folder), because the event fact and the funnel feed many
marts and reports.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.config import DEFAULT_SETTINGS, Settings
from hirelens.functions import (
    flag_loose, flag_strict, flag_three_way, flag_true_or_null, nullif_blank, spread_key, trim_space, utc_day, utc_ts,
)
from hirelens.operators import events as ev_ops
from hirelens.operators import people, stages
from hirelens.operators.keys import latest_by_key, latest_of_repeated
from hirelens.operators.lookups import Lookups
from hirelens.session import fresh_dir, materialize
from hirelens.sources.tables import RawTables, read_mart

MODEL_TABLES = (
    ("final_job", "job"), ("final_user", "user"), ("final_client", "client"),
    ("final_job_goals", "job_goal"), ("final_talent", "talent"), ("final_email", "email"),
    ("final_event", "event"), ("final_candidate", "candidate"),
    ("final_candidate_stage", "candidate_stage"), ("final_screen", "screen"),
)


# What reports read of the published marts, by the names the models have here.
PUBLISHED = {"mart_candidates": "candidates", "mart_jobs": "jobs", "events_monthly": "events_monthly",
             "candidate_stage": "candidates", "client": "clients", "screen": "screens", "user": "users",
             "job_goal": "job_goals"}


def _s(v):
    return F.lit(None).cast(v)


def goal_number(col="Goal_number"):
    """Whole-number text, optionally with a zero fraction ('2.0'), as an int."""
    c = F.col(col)
    return F.when(c.rlike(r"^[+-]?[0-9]+(\.0+)?$"), c.try_cast("double").try_cast("int"))


class Models:
    """Model tables over one set of raw tables, each materialised on first use."""

    def __init__(self, spark: SparkSession, raw: RawTables, settings: Settings = DEFAULT_SETTINGS,
                 store: str | None = None):
        self.spark = spark
        self.raw = raw
        self.settings = settings
        # A folder of its own for each build: files in use are never written over.
        self.store = store or fresh_dir(spark, "models")
        self._built: dict[str, DataFrame] = {}

    @classmethod
    def published(cls, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS) -> "Models":
        """The published marts under ``folder``, for reports that then read no raw table.

        A report that needs more than they hold raises LookupError.
        """
        m = cls(spark, None, settings, store=folder)
        m._built = {name: read_mart(spark, folder, mart, view=False) for name, mart in PUBLISHED.items()}
        return m

    def _keep(self, name: str, build) -> DataFrame:
        if name not in self._built:
            if self.raw is None:
                raise LookupError(f"the published marts do not hold {name}")
            self._built[name] = materialize(build(), f"{self.store}/{name}")
        return self._built[name]

    # ---- shared inputs -------------------------------------------------
    @cached_property
    def lookups(self) -> Lookups:
        return Lookups(self.raw["lookup"], self.settings.broadcast_max_rows)

    @property
    def candidate_snapshot(self) -> DataFrame:
        return self._keep("candidate_snapshot", lambda: latest_of_repeated(self.raw["candidate"]))

    @property
    def talent_snapshot(self) -> DataFrame:
        return self._keep("talent_snapshot", lambda: latest_of_repeated(self.raw["talent"]))

    @property
    def raw_events(self) -> DataFrame:
        """Distinct raw events, deleted ones included, with duplicate flag."""
        def build():
            return ev_ops.flag_event_duplicates(
                ev_ops.distinct_events(self.raw["hiring_event"], self.settings), self.event_log)
        return self._keep("raw_events", build)

    # ---- models --------------------------------------------------------
    @property
    def job(self) -> DataFrame:
        return self._keep("job", self._build_job)

    def _build_job(self) -> DataFrame:
        lk = self.lookups
        jobs = self.raw["job"]
        company = self.raw["company"].select(F.col("_id").alias("_co_id"))
        managers = self.raw["hiring_manager"].select(
            F.col("_id").alias("_hm_id"), F.col("Name").alias("_hm_name"), F.col("Email").alias("_hm_email"))
        subs = lk.kind("Job_sub_category").select(
            F.col("_id").alias("_sub_id"), F.col("name").alias("job_subcategory"), F.col("ref_id").alias("_cat_ref"))
        ats = people.assign_ats_id(jobs).select(F.col("_id").alias("_ats_job"), "job_ats_id")
        out = (jobs.join(company, F.col("Company") == F.col("_co_id"), "left")
                   .join(managers, F.col("HiringManager") == F.col("_hm_id"), "left")
                   .join(lk.bcast(subs), F.col("sub_category") == F.col("_sub_id"), "left"))
        out = lk.decode(out, "_cat_ref", "job_category", "job_category")
        out = out.join(ats, F.col("_id") == F.col("_ats_job"), "left")
        return out.select(
            F.col("_id").alias("job_id"), F.col("_co_id").alias("client_id"),
            F.substring("Created_Date", 1, 10).try_cast("date").alias("date_created"),
            _s("date").alias("date_first_hired"), _s("date").alias("date_first_hired_contacted"),
            F.col("Title").alias("job_title"), "job_category", "job_subcategory",
            F.col("Location_address").alias("job_location"),
            F.coalesce("_hm_name", F.lit("-not available-")).alias("user_hiring_manager"),
            F.lower(trim_space("_hm_email")).alias("email_hiring_manager"),
            F.col("recruiter_responsible").alias("job_recruiter"), F.col("sourcer_responsible").alias("job_sourcer"),
            "job_ats_id",
            flag_loose("archived").alias("is_job_archived"),
            flag_loose("external_recruiter").alias("is_external_recruiter"),
            flag_three_way("test").alias("test"), flag_three_way("executive_search").alias("executive_search"),
        )

    @property
    def current_roles(self) -> DataFrame:
        return people.current_roles(self.raw["hiring_event"], self.lookups, self.settings.role_change_type)

    @property
    def user(self) -> DataFrame:
        def build():
            roles = self.current_roles.withColumnRenamed("user_id", "_r_user")
            staff = self.raw["staff"]
            return staff.join(roles, F.col("_id") == F.col("_r_user"), "left").select(
                F.col("_id").alias("user_id"),
                F.concat(F.col("First_Name"), F.lit(" "), F.col("Last_Name")).alias("user_name"),
                F.col("authentication_email_email").alias("user_email"),
                F.col("Employee_number").alias("employee_number"), "role_current", "sub_role_current")
        return self._keep("user", build)

    @property
    def client(self) -> DataFrame:
        def build():
            company = self.raw["company"].select(F.col("_id").alias("_co_id"), F.col("Name").alias("client_name"))
            jobs = self.job.where(F.col("client_id").isNotNull())
            return (jobs.join(company, F.col("client_id") == F.col("_co_id"))
                        .where(F.col("client_name").isNotNull())
                        .groupBy("client_id", "client_name")
                        .agg(F.max("is_job_archived").alias("is_client_archived"), F.max("test").alias("test")))
        return self._keep("client", build)

    @property
    def job_goal(self) -> DataFrame:
        def build():
            return self.raw["job_goal"].select(
                F.col("_id").alias("goal_id"), F.col("Job").alias("job_id"), goal_number().alias("goal_number"),
                utc_day(utc_ts("Created_Date")).alias("date_created"),
                utc_day(utc_ts("Modified_Date")).alias("date_modified"))
        return self._keep("job_goal", build)

    @property
    def talent_base(self) -> DataFrame:
        """Talent snapshot with parsed time, clean URL and main email."""
        snap = self.talent_snapshot
        return (snap.withColumn("_ts", utc_ts("Created_Date"))
                    .withColumn("linkedin_link", people.normalize_profile_url("linkedin"))
                    .join(people.main_email(self.raw["talent_email"]), F.col("_id") == F.col("_me_talent"), "left")
                    .drop("_me_talent"))

    @property
    def talent(self) -> DataFrame:
        def build():
            base = self.talent_base
            dups = people.flag_talent_duplicates(base).withColumnRenamed("_id", "_d_id")
            out = base.join(dups, F.col("_id") == F.col("_d_id"), "left")
            return out.select(
                F.col("_id").alias("talent_id"), utc_day("_ts").alias("date_created"),
                F.col("_ts").alias("timestamp_created"), F.col("Full_name").alias("full_name"),
                F.col("companyName").alias("current_company"), F.col("currentTitle").alias("current_title"),
                "main_email", "linkedin_link", "LinkedinMainID", "linkedin_nick",
                F.coalesce("is_talent_duplicated", F.lit(False)).alias("is_talent_duplicated"),
                F.lit("").alias("duplicates"), F.col("location_address").alias("location"),
                _s("string").alias("location_country"), _s("string").alias("location_city"))
        return self._keep("talent", build)

    @property
    def email(self) -> DataFrame:
        def build():
            emails = self.raw["talent_email"]
            flags = people.flag_email_duplicates(emails).withColumnRenamed("_id", "_f_id")
            return emails.join(flags, F.col("_id") == F.col("_f_id"), "left").select(
                F.col("_id").alias("email_id"), F.col("talent").alias("talent_id"),
                utc_day(utc_ts("Created_Date")).alias("date_created"), "email", "is_email_duplicated")
        return self._keep("email", build)

    @property
    def event_log(self) -> DataFrame:
        """The raw events as landed, copies and deleted ones included, with their time and delete flag."""
        log = self.raw["hiring_event"].withColumn("is_deleted", ev_ops.deleted_flag(self.settings))
        return log.withColumn("event_time", ev_ops.event_time())

    @property
    def live_events(self) -> DataFrame:
        """The raw events as landed that are not deleted, copies included, with the name of their type."""
        return self.lookups.decode(
            ev_ops.drop_deleted_events(self.event_log), "event_type", "EventType", "_event_type_name")

    @property
    def stage_facts(self) -> DataFrame:
        """What each candidate's events say about the funnel; see ``stages.event_facts``.

        This depends on no other events, so it is read from the log: the few
        columns it takes are shuffled once, to their candidate, where copies meet.
        """
        lk = self.lookups
        e = self.live_events.join(lk.stages(), F.col("moved_to_stage") == F.col("_stage_id"), "left")
        e = lk.decode(e, "Automation_flow", "Automationflow", "automation_flow_name")
        e = e.join(lk.steps(), F.col("Automation_step") == F.col("_step_id"), "left")
        rows = e.select(
            "_id", nullif_blank("Candidate").alias("candidate_id"), F.col("event_time").alias("date_created"),
            F.col("_event_type_name").alias("event_type"), F.col("_stage_name").alias("moved_to_stage"),
            F.col("_stage_type").alias("moved_to_stageType"), F.col("_step_order").alias("automation_step_order"),
            "automation_flow_name").where(F.col("candidate_id").isNotNull() & stages.tells_of_stages(self.settings))
        return stages.event_facts(rows.repartition("candidate_id").distinct(), self.settings)

    @property
    def profile_views(self) -> DataFrame:
        """Latest profile-view day per person; only the view events look up their candidate."""
        views = self.live_events.where(F.col("_event_type_name") == self.settings.profile_view_type)
        views = ev_ops.resolve_event_keys(views, self.candidate_snapshot)
        return stages.profile_view_days(
            views.select("talent_id", "date_created", F.col("_event_type_name").alias("event_type")), self.settings)

    @property
    def keyed_events(self) -> DataFrame:
        """The event fact but for the first touches that only a talent gives; ``is_open`` marks those rows.

        Whole events are shuffled once, to their candidate.  All else is looked
        for in a few columns of the log and brought to them.
        """
        return self._keep("keyed_events", self._build_keyed_events)

    def _build_keyed_events(self) -> DataFrame:
        lk = self.lookups
        live = self.live_events
        own = live.withColumn("candidate_id", nullif_blank("Candidate")).withColumn("date_created", F.col("event_time"))
        e = ev_ops.gather_by_candidate(live.select(
            "_id", "Candidate", "talent", "job", "event_time", "_event_type_name", "moved_to_stage", "who_created_event",
            "who_event_created_for", "Automation_flow", "Automation_step", "not_fit", "not_fit_reason",
            flag_loose("external_recruiter").alias("is_external_recruiter"),
            flag_true_or_null("AI").alias("is_event_createdby_ai"), F.col("Ai_Search").alias("ai_rearch_id")),
            self.event_log, self.raw["outreach_message"])
        e = ev_ops.resolve_event_keys(e, self.candidate_snapshot)
        e = ev_ops.first_touch_of_candidate(e, own)
        e = ev_ops.flag_engagement(e, "_event_type_name", own)
        e = e.join(lk.stages(), F.col("moved_to_stage") == F.col("_stage_id"), "left")
        e = lk.decode(e, "Automation_flow", "Automationflow", "automation_flow_name")
        e = e.join(lk.steps(), F.col("Automation_step") == F.col("_step_id"), "left")
        step_name = F.when(F.col("_step_id").isNotNull(), F.concat(
            F.col("_step_order").cast("string"), F.lit(" - "), F.col("_step_type"), F.lit(" - "), F.col("_event_type_name")))
        return e.select(
            F.col("_id").alias("event_id"), "candidate_id", "talent_id", "job_id", "date_created",
            "is_event_duplicated", "is_external_recruiter", F.col("_event_type_name").alias("event_type"),
            F.col("_stage_name").alias("moved_to_stage"), F.col("_stage_type").alias("moved_to_stageType"),
            "who_created_event", "who_created_event_first", "who_event_created_for", "automation_flow_name",
            F.col("_step_type").alias("automation_step_type"), F.col("_step_order").alias("automation_step_order"),
            step_name.alias("automation_step_name"),
            F.coalesce("_subcon", F.lit("?")).alias("automation_step_subcon"),
            F.coalesce("_con", F.lit("?")).alias("automation_step_con"),
            "automation_is_message_read", "automation_is_message_replied", "automation_message_version_id",
            "is_event_createdby_ai", "ai_rearch_id", "not_fit", "not_fit_reason",
            ev_ops.without_first_touch().alias("is_open"))

    @property
    def event(self) -> DataFrame:
        """The event fact: what ``keyed_events`` has settled, and its open rows written anew."""
        if "event" not in self._built:
            keyed = self.keyed_events
            filled = self._keep("first_touch_by_talent", lambda: ev_ops.talent_first_touch(
                keyed.where("is_open"), keyed, "event_id"))
            self._built["event"] = keyed.where("NOT is_open").unionByName(filled).drop("is_open")
        return self._built["event"]

    @property
    def candidate(self) -> DataFrame:
        return self._keep("candidate", self._build_candidate)

    def _build_candidate(self) -> DataFrame:
        lk = self.lookups
        snap = self.candidate_snapshot
        urls = latest_by_key(self.raw["talent"].select("_id", "batch_id", "linkedin"))
        dups = people.flag_candidate_duplicates(snap, urls).withColumnRenamed("_id", "_d_id")
        ai = people.flag_ai_candidates(snap, self.raw["hiring_event"], lk, self.settings.ai_sourced_type)
        ai = ai.withColumnRenamed("candidate_id", "_ai_id")
        out = lk.decode(snap, "reason_not_interested", "ReasonNotInterested", "_reason")
        out = lk.decode(out, "Sourcedsource", "Sourced_source", "source")
        out = lk.decode(out, "hired_currency", "Salary_currency", "_currency")
        out = (out.join(dups, F.col("_id") == F.col("_d_id"), "left")
                  .join(ai, F.col("_id") == F.col("_ai_id"), "left"))
        return out.select(
            F.col("_id").alias("candidate_id"), F.col("Job").alias("job_id"), F.col("Talent").alias("talent_id"),
            F.col("sourcer").alias("candidate_sourcer"), F.col("_reason").alias("reason_not_interested"),
            F.col("hired_salary_euro").try_cast("double").alias("hired_salary_eur"),
            F.col("hired_salary").try_cast("double").alias("hired_salary"),
            F.coalesce("_currency", "hired_currency").alias("hired_salary_currency"),
            "is_candidate_duplicated",
            flag_loose("disqualified").alias("is_candidate_disqualified"),
            flag_strict("archived").alias("is_candidate_archived"),
            "is_candidate_createdby_ai", F.col("atsID").alias("candidate_ats_id"), "source")

    @property
    def candidate_stage(self) -> DataFrame:
        return self._keep("candidate_stage", self._build_candidate_stage)

    def _build_candidate_stage(self) -> DataFrame:
        snap = self.candidate_snapshot.select(
            F.col("_id").alias("_cs_id"), F.col("Talent").alias("_cs_talent"), F.col("Created_Date").alias("_cs_created"))
        ranks = stages.rank_stage(self.candidate_snapshot, self.lookups)
        facts = self.stage_facts.withColumnRenamed("candidate_id", "_f_id")
        notes = stages.screen_note_days(self.raw["screen_note"])
        views = self.profile_views
        talent_ok = F.col("_cs_talent").isNotNull()
        talent_key = spread_key(F.col("_cs_talent"), F.col("candidate_id"))
        out = (ranks.join(snap, F.col("candidate_id") == F.col("_cs_id"))
                    .join(facts, F.col("candidate_id") == F.col("_f_id"), "left")
                    .join(notes, F.col("candidate_id") == F.col("_sn_cand"), "left")
                    .join(views, (talent_key == F.col("_pv_talent")) & talent_ok, "left"))
        out = (stages.gate_stage_dates(out)
               .withColumn("date_screen_actual", F.coalesce("_evaluated", "_noted"))
               .withColumn("date_lnkdin_viewed", F.col("_viewed"))
               .withColumn("date_created", utc_day(utc_ts("_cs_created"))))
        out = stages.backfill_stage_dates(out)
        counts = [F.coalesce(F.col(name), F.lit(0)).cast("int").alias(name) for name, _ in stages.AUTOMATION_COUNTS]
        return out.select(
            "candidate_id", "stage_current_type", "stage_current", "date_created", "date_lnkdin_viewed",
            "date_contacted", "date_screen", "date_screen_actual", "date_interview", "date_offer", "date_hired",
            *counts)

    @property
    def screen(self) -> DataFrame:
        def build():
            lk = self.lookups
            out = self.raw["screen_note"]
            decoded = (
                ("Current_salary_currency", "Salary_currency", "current_salary_currency"),
                ("Desired_salary_currency", "Salary_currency", "desired_salary_currency"),
                ("Salary_type", "SalaryType", "salary_type"),
                ("relocation_dropdown", "recruiter_screen_relocation_dropdown", "relocation"),
                ("start_date_dropdown", "recruiter_screen_notice_period_dropdown", "start_date"),
                ("visa_dropdown", "recruiter_screen_visa_dropdown", "visa"),
            )
            # Spark matches names case-insensitively, so decode into temporary names.
            for col, kind, name in decoded:
                out = lk.decode(out, col, kind, f"_dec_{name}")
            dec = {name: F.col(f"_dec_{name}").alias(name) for _, _, name in decoded}
            return out.select(
                F.col("_id").alias("screen_id"), F.col("candidate").alias("candidate_id"),
                utc_day(utc_ts("Created_Date")).alias("date_created"), F.col("Current_salary").alias("current_salary"),
                dec["current_salary_currency"], F.col("desired_salary"), dec["desired_salary_currency"],
                F.col("Location").alias("location"), "rating", F.col("recruiter").alias("user_recruiter"),
                dec["relocation"], dec["salary_type"], dec["start_date"], dec["visa"])
        return self._keep("screen", build)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def all_models(self) -> dict[str, DataFrame]:
        return {final: self.table(name) for final, name in MODEL_TABLES}
