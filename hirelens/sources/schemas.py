"""Declared raw schemas.

Raw exports are text: every column is a nullable string except the landing
``batch_id``.  Declaring the schema instead of inferring it keeps results
independent of sampling and lets a missing column read as NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "lookup": ("_id", "kind", "name", "ref_id", "order_number", "Created_Date", "Modified_Date"),
    "staff": ("_id", "First_Name", "Last_Name", "Employee_number", "authentication_email_email",
              "Created_Date", "Modified_Date"),
    "company": ("_id", "Name", "client", "ats", "Created_Date", "Modified_Date"),
    "hiring_manager": ("_id", "Name", "Email", "Created_Date", "Modified_Date"),
    "job": ("_id", "Title", "Company", "HiringManager", "recruiter_responsible", "sourcer_responsible",
            "sub_category", "Location_address", "atsID", "campaign_inREPLY", "archived", "test",
            "executive_search", "external_recruiter", "Created_Date", "Modified_Date"),
    "job_goal": ("_id", "Job", "Goal_number", "Created_Date", "Modified_Date"),
    "talent": ("_id", "batch_id", "Full_name", "companyName", "currentTitle", "linkedin",
               "LinkedinMainID", "linkedin_nick", "location_address", "Created_Date", "Modified_Date"),
    "talent_email": ("_id", "talent", "email", "Created_Date", "Modified_Date"),
    "candidate": ("_id", "batch_id", "Job", "Talent", "Stage", "sourcer", "reason_not_interested",
                  "Sourcedsource", "hired_currency", "hired_salary", "hired_salary_euro",
                  "disqualified", "archived", "atsID", "linkedin", "Created_Date", "Modified_Date"),
    "hiring_event": ("_id", "batch_id", "Candidate", "talent", "job", "event_type", "moved_to_stage",
                     "who_created_event", "who_event_created_for", "Automation_flow", "Automation_step",
                     "duxsoupMessage", "Nylas_email", "new_role", "new_sub_role", "AI", "archived",
                     "external_recruiter", "not_fit", "not_fit_reason", "Ai_Search", "Content",
                     "ats_creation_time", "Created_Date", "Modified_Date"),
    "outreach_message": ("_id", "channel", "version", "Read", "Created_Date", "Modified_Date"),
    "screen_note": ("_id", "candidate", "recruiter", "Current_salary", "desired_salary",
                    "Current_salary_currency", "Desired_salary_currency", "Salary_type",
                    "relocation_dropdown", "start_date_dropdown", "visa_dropdown", "Location", "rating",
                    "Created_Date", "Modified_Date"),
}

RAW_TABLES = tuple(RAW_COLUMNS)

_LONG_COLUMNS = {"batch_id"}


def raw_schema(table: str) -> T.StructType:
    """All-text schema of a raw table; ``batch_id`` is a long."""
    return T.StructType([
        T.StructField(c, T.LongType() if c in _LONG_COLUMNS else T.StringType(), True)
        for c in RAW_COLUMNS[table]
    ])


def text_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])

# Flag columns of each raw table (text 'True'/'False'/'1'/...; JSON may carry real booleans).
FLAG_COLUMNS: dict[str, tuple[str, ...]] = {
    "company": ("client",),
    "job": ("archived", "test", "executive_search", "external_recruiter"),
    "candidate": ("disqualified", "archived"),
    "hiring_event": ("AI", "archived", "external_recruiter", "not_fit"),
}
