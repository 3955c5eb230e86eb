"""Plain SQL statements of what the model tables, marts and reports return.

They restate each result in a second shape (windows with ROW_NUMBER and
correlated EXISTS where the Spark plans use aggregates and joins) and run on
DuckDB over the raw tables registered as views under their own names.  The
test suite compares every Spark query with its statement here.
"""

from __future__ import annotations

_TS_FORMATS = "['%Y-%m-%dT%H:%M:%S.%gZ', '%Y-%m-%dT%H:%M:%SZ']"


def _ts(col: str) -> str:
    """ISO-8601 UTC text to a timestamp; NULL when it does not parse."""
    return f"try_strptime({col}, {_TS_FORMATS})"


def _day(col: str) -> str:
    return f"CAST({_ts(col)} AS DATE)"


_TRIM = r"regexp_replace({c}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"
_LOOSE = "('True', 'true', '1')"

MODEL_CTES = f"""
cand_snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY _id ORDER BY batch_id DESC) AS rn FROM candidate) WHERE rn = 1),
tal_snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY _id ORDER BY batch_id DESC) AS rn FROM talent) WHERE rn = 1),
stages_dim AS (
  SELECT s._id AS stage_id, s.name AS stage_name, t.name AS stage_type
  FROM lookup s LEFT JOIN lookup t ON t._id = s.ref_id AND t.kind = 'stagesType'
  WHERE s.kind = 'stages'),
ev_raw AS (SELECT DISTINCT * FROM hiring_event),
ev_dup AS (
  SELECT *, row_number() OVER (
      PARTITION BY talent, job, event_type, CAST(t AS DATE) ORDER BY t ASC NULLS LAST, _id ASC) > 1 AS is_dup
  FROM (SELECT *, coalesce({_ts('ats_creation_time')}, {_ts('Created_Date')}) AS t FROM ev_raw)),
ev_live AS (
  SELECT * FROM ev_dup
  WHERE Content IS DISTINCT FROM '[removed]' AND archived IS DISTINCT FROM 'True'),
ev_keys AS (
  SELECT e.*, nullif(e.Candidate, '') AS candidate_id,
    CASE WHEN e.talent IS NOT NULL AND e.talent <> '' THEN e.talent ELSE c.Talent END AS talent_id,
    CASE WHEN e.job IS NOT NULL AND e.job <> '' THEN e.job
         WHEN c._id IS NULL THEN NULL WHEN c.Job = '' THEN '--None--' ELSE c.Job END AS job_id,
    e.t AS date_created
  FROM ev_live e LEFT JOIN cand_snap c ON c._id = nullif(e.Candidate, '')),
ev_dec AS (
  SELECT k.*, et.name AS event_type_name, sd.stage_name, sd.stage_type, fl.name AS flow_name,
    st._id AS step_id, st.name AS step_type, TRY_CAST(st.order_number AS INTEGER) AS step_order,
    sc.name AS subcon, cn.name AS con
  FROM ev_keys k
  LEFT JOIN lookup et ON et._id = k.event_type AND et.kind = 'EventType'
  LEFT JOIN stages_dim sd ON sd.stage_id = k.moved_to_stage
  LEFT JOIN lookup fl ON fl._id = k.Automation_flow AND fl.kind = 'Automationflow'
  LEFT JOIN lookup st ON st._id = k.Automation_step AND st.kind = 'Automationstep'
  LEFT JOIN lookup sc ON sc._id = st.ref_id AND sc.kind = 'Sub_conditional'
  LEFT JOIN lookup cn ON cn._id = sc.ref_id AND cn.kind = 'Conditional'),
ft_cand AS (
  SELECT candidate_id, who_created_event AS ft FROM (
    SELECT candidate_id, who_created_event,
      row_number() OVER (PARTITION BY candidate_id ORDER BY date_created ASC NULLS LAST, _id) AS rn
    FROM ev_dec WHERE candidate_id IS NOT NULL AND who_created_event <> '') WHERE rn = 1),
ft_tal AS (
  SELECT talent_id, who_created_event AS ft FROM (
    SELECT talent_id, who_created_event,
      row_number() OVER (PARTITION BY talent_id ORDER BY date_created ASC NULLS LAST, _id) AS rn
    FROM ev_dec WHERE talent_id <> '' AND who_created_event <> '') WHERE rn = 1),
m_event AS (
  SELECT e._id AS event_id, e.candidate_id, e.talent_id, e.job_id, e.date_created,
    e.is_dup AS is_event_duplicated,
    coalesce(e.external_recruiter IN {_LOOSE}, false) AS is_external_recruiter,
    e.event_type_name AS event_type, e.stage_name AS moved_to_stage, e.stage_type AS moved_to_stageType,
    e.who_created_event, coalesce(fc.ft, fta.ft) AS who_created_event_first, e.who_event_created_for,
    e.flow_name AS automation_flow_name, e.step_type AS automation_step_type,
    e.step_order AS automation_step_order,
    CASE WHEN e.step_id IS NULL THEN NULL
         ELSE CAST(e.step_order AS VARCHAR) || ' - ' || e.step_type || ' - ' || e.event_type_name
    END AS automation_step_name,
    coalesce(e.subcon, '?') AS automation_step_subcon, coalesce(e.con, '?') AS automation_step_con,
    CASE WHEN e.event_type_name = 'Email Sent' AND (
              EXISTS (SELECT 1 FROM ev_dec r WHERE r.candidate_id = e.candidate_id
                      AND r.Automation_flow = e.Automation_flow AND r.Automation_step = e.Automation_step
                      AND r.event_type_name IN ('Email Read', 'Email Replied'))) THEN TRUE
         WHEN e.event_type_name = 'Linkedin Sent Contact' AND (
              EXISTS (SELECT 1 FROM ev_dec r WHERE r.candidate_id = e.candidate_id
                      AND r.Automation_flow = e.Automation_flow AND r.Automation_step = e.Automation_step
                      AND r.event_type_name IN ('Linkedin Connected', 'Linkedin Responded'))) THEN TRUE
    END AS automation_is_message_read,
    CASE WHEN EXISTS (SELECT 1 FROM ev_dec r WHERE r.candidate_id = e.candidate_id
                      AND r.Automation_flow = e.Automation_flow AND r.Automation_step = e.Automation_step
                      AND r.event_type_name = CASE e.event_type_name
                          WHEN 'Email Sent' THEN 'Email Replied'
                          WHEN 'Linkedin Sent Contact' THEN 'Linkedin Responded'
                          WHEN 'Message sent' THEN 'Linkedin Responded'
                          WHEN 'Linkedin inMail sent' THEN 'Linkedin inMail received' END) THEN TRUE
    END AS automation_is_message_replied,
    CASE WHEN em._id IS NOT NULL THEN em.version ELSE li.version END AS automation_message_version_id,
    CASE WHEN e.AI IN {_LOOSE} THEN TRUE END AS is_event_createdby_ai,
    e.Ai_Search AS ai_rearch_id, e.not_fit, e.not_fit_reason
  FROM ev_dec e
  LEFT JOIN ft_cand fc ON fc.candidate_id = e.candidate_id
  LEFT JOIN ft_tal fta ON fta.talent_id = e.talent_id AND e.talent_id <> ''
  LEFT JOIN outreach_message li ON li._id = e.duxsoupMessage AND e.duxsoupMessage <> ''
  LEFT JOIN outreach_message em ON em._id = e.Nylas_email AND e.Nylas_email <> ''),
ats_ids AS (
  SELECT _id AS job_id,
    CASE WHEN atsID <> '' AND row_number() OVER (
        PARTITION BY atsID ORDER BY TRY_CAST(left(Created_Date, 10) AS DATE) DESC NULLS LAST, _id) = 1
      THEN atsID END AS job_ats_id
  FROM job),
m_job AS (
  SELECT j._id AS job_id, co._id AS client_id, TRY_CAST(left(j.Created_Date, 10) AS DATE) AS date_created,
    NULL::DATE AS date_first_hired, NULL::DATE AS date_first_hired_contacted, j.Title AS job_title,
    cat.name AS job_category, sub.name AS job_subcategory, j.Location_address AS job_location,
    coalesce(hm.Name, '-not available-') AS user_hiring_manager,
    lower({_TRIM.format(c='hm.Email')}) AS email_hiring_manager,
    j.recruiter_responsible AS job_recruiter, j.sourcer_responsible AS job_sourcer, a.job_ats_id,
    coalesce(j.archived IN {_LOOSE}, false) AS is_job_archived,
    coalesce(j.external_recruiter IN {_LOOSE}, false) AS is_external_recruiter,
    CASE j.test WHEN 'True' THEN TRUE WHEN 'False' THEN FALSE END AS test,
    CASE j.executive_search WHEN 'True' THEN TRUE WHEN 'False' THEN FALSE END AS executive_search
  FROM job j
  LEFT JOIN company co ON co._id = j.Company
  LEFT JOIN hiring_manager hm ON hm._id = j.HiringManager
  LEFT JOIN lookup sub ON sub._id = j.sub_category AND sub.kind = 'Job_sub_category'
  LEFT JOIN lookup cat ON cat._id = sub.ref_id AND cat.kind = 'job_category'
  LEFT JOIN ats_ids a ON a.job_id = j._id),
role_rows AS (
  SELECT who_event_created_for AS user_id, new_role, new_sub_role FROM (
    SELECT *, row_number() OVER (
        PARTITION BY who_event_created_for ORDER BY {_ts('Created_Date')} DESC NULLS LAST, _id DESC) AS rn
    FROM ev_raw
    WHERE event_type IN (SELECT _id FROM lookup WHERE kind = 'EventType' AND name = 'Role Change')
      AND new_role <> '') WHERE rn = 1),
cur_roles AS (
  SELECT r.user_id, ro.name AS role_current, sr.name AS sub_role_current
  FROM role_rows r
  LEFT JOIN lookup ro ON ro._id = r.new_role AND ro.kind = 'Roles'
  LEFT JOIN lookup sr ON sr._id = r.new_sub_role AND sr.kind = 'sub_roles'),
m_user AS (
  SELECT s._id AS user_id, s.First_Name || ' ' || s.Last_Name AS user_name,
    s.authentication_email_email AS user_email, s.Employee_number AS employee_number,
    r.role_current, r.sub_role_current
  FROM staff s LEFT JOIN cur_roles r ON r.user_id = s._id),
m_client AS (
  SELECT j.client_id, co.Name AS client_name, bool_or(j.is_job_archived) AS is_client_archived,
    bool_or(j.test) AS test
  FROM m_job j JOIN company co ON co._id = j.client_id
  WHERE co.Name IS NOT NULL GROUP BY j.client_id, co.Name),
m_goal AS (
  SELECT _id AS goal_id, Job AS job_id,
    CASE WHEN regexp_full_match(Goal_number, '[+-]?[0-9]+(\\.0+)?')
         THEN CAST(CAST(Goal_number AS DOUBLE) AS INTEGER) END AS goal_number,
    {_day('Created_Date')} AS date_created, {_day('Modified_Date')} AS date_modified
  FROM job_goal),
main_em AS (
  SELECT talent, email FROM (
    SELECT talent, email,
      row_number() OVER (PARTITION BY talent ORDER BY {_ts('Created_Date')} DESC NULLS LAST, _id) AS rn
    FROM talent_email) WHERE rn = 1),
tal_base AS (
  SELECT t.*, {_ts('t.Created_Date')} AS tts,
    CASE WHEN t.linkedin IS NULL OR {_TRIM.format(c='t.linkedin')} IN ('', 'undefined') THEN NULL
         WHEN starts_with(t.linkedin, 'http') THEN lower({_TRIM.format(c='t.linkedin')})
         ELSE 'https://' || lower({_TRIM.format(c='t.linkedin')}) END AS linkedin_link,
    me.email AS main_email
  FROM tal_snap t LEFT JOIN main_em me ON me.talent = t._id),
tal_dup AS (
  SELECT b._id, coalesce(b.tts IS NOT NULL AND (
      (b.linkedin_link <> '' AND EXISTS (SELECT 1 FROM tal_base o WHERE o._id <> b._id
          AND o.linkedin_link = b.linkedin_link AND o.tts <= b.tts))
      OR (b.LinkedinMainID <> '' AND EXISTS (SELECT 1 FROM tal_base o WHERE o._id <> b._id
          AND o.LinkedinMainID = b.LinkedinMainID AND o.tts <= b.tts))
      OR (b.main_email <> '' AND EXISTS (SELECT 1 FROM tal_base o WHERE o._id <> b._id
          AND o.main_email = b.main_email AND o.tts <= b.tts))), false) AS is_dup
  FROM tal_base b),
m_talent AS (
  SELECT b._id AS talent_id, CAST(b.tts AS DATE) AS date_created, b.tts AS timestamp_created,
    b.Full_name AS full_name, b.companyName AS current_company, b.currentTitle AS current_title,
    b.main_email, b.linkedin_link, b.LinkedinMainID, b.linkedin_nick, d.is_dup AS is_talent_duplicated,
    '' AS duplicates, b.location_address AS location, NULL::VARCHAR AS location_country,
    NULL::VARCHAR AS location_city
  FROM tal_base b JOIN tal_dup d ON d._id = b._id),
m_email AS (
  SELECT _id AS email_id, talent AS talent_id, {_day('Created_Date')} AS date_created, email,
    CASE WHEN email IS NULL OR email = '' THEN FALSE
         ELSE row_number() OVER (PARTITION BY email ORDER BY {_ts('Created_Date')} DESC NULLS LAST, _id) > 1
    END AS is_email_duplicated
  FROM talent_email),
cand_dup AS (
  SELECT c._id,
    CASE WHEN c.linkedin IS NULL OR c.linkedin = '' THEN FALSE
         ELSE row_number() OVER (PARTITION BY c.Job, t.linkedin
                                 ORDER BY {_ts('c.Created_Date')} ASC NULLS LAST, c._id) > 1 END AS is_dup
  FROM cand_snap c LEFT JOIN tal_snap t ON t._id = c.Talent),
m_candidate AS (
  SELECT c._id AS candidate_id, c.Job AS job_id, c.Talent AS talent_id, c.sourcer AS candidate_sourcer,
    rn.name AS reason_not_interested, TRY_CAST(c.hired_salary_euro AS DOUBLE) AS hired_salary_eur,
    TRY_CAST(c.hired_salary AS DOUBLE) AS hired_salary, coalesce(cur.name, c.hired_currency) AS hired_salary_currency,
    d.is_dup AS is_candidate_duplicated,
    coalesce(c.disqualified IN {_LOOSE}, false) AS is_candidate_disqualified,
    coalesce(c.archived = 'True', false) AS is_candidate_archived,
    EXISTS (SELECT 1 FROM hiring_event e WHERE e.Candidate = c._id AND e.AI IN {_LOOSE}
            AND e.event_type IN (SELECT _id FROM lookup WHERE kind = 'EventType' AND name = 'AI Sourced'))
      AS is_candidate_createdby_ai,
    c.atsID AS candidate_ats_id, src.name AS source
  FROM cand_snap c
  JOIN cand_dup d ON d._id = c._id
  LEFT JOIN lookup rn ON rn._id = c.reason_not_interested AND rn.kind = 'ReasonNotInterested'
  LEFT JOIN lookup src ON src._id = c.Sourcedsource AND src.kind = 'Sourced_source'
  LEFT JOIN lookup cur ON cur._id = c.hired_currency AND cur.kind = 'Salary_currency'),
cand_rank AS (
  SELECT c._id AS candidate_id, sd.stage_name AS stage_current, sd.stage_type AS stage_current_type,
    CASE WHEN sd.stage_type = 'Offer' THEN 4
         WHEN sd.stage_type = 'Hired' THEN 5
         WHEN sd.stage_name IN ('Referred', 'Downloaded', 'Prospects', 'Applied')
              OR starts_with(sd.stage_name, 'Sourced') THEN 0
         WHEN sd.stage_type IN ('Contacted', 'Positive Response') THEN 1
         WHEN sd.stage_type = 'Recruiter Screen' THEN 2
         WHEN sd.stage_type IN ('Reference Check', 'Offsite') OR contains(lower(sd.stage_type), 'interview')
              OR contains(lower(sd.stage_name), 'interview') THEN 3
         ELSE 0 END AS stage_rank,
    c.Talent, c.Created_Date
  FROM cand_snap c LEFT JOIN stages_dim sd ON sd.stage_id = c.Stage),
cand_moves AS (
  SELECT candidate_id,
    max(CASE WHEN moved_to_stageType = 'Contacted' AND moved_to_stage <> 'Responded'
             THEN CAST(date_created AS DATE) END) AS mc,
    max(CASE WHEN moved_to_stageType = 'Recruiter Screen' THEN CAST(date_created AS DATE) END) AS ms,
    max(CASE WHEN moved_to_stageType IN ('Offsite', 'Interview') OR contains(lower(moved_to_stage), 'interview')
             THEN CAST(date_created AS DATE) END) AS mi,
    max(CASE WHEN moved_to_stageType = 'Offer' THEN CAST(date_created AS DATE) END) AS mo,
    max(CASE WHEN moved_to_stageType = 'Hired' THEN CAST(date_created AS DATE) END) AS mh,
    max(CASE WHEN event_type = 'Evaluation' THEN CAST(date_created AS DATE) END) AS mev
  FROM m_event GROUP BY candidate_id),
cand_auto AS (
  SELECT candidate_id,
    count(CASE WHEN event_type = 'Email Sent' THEN 1 END) AS ae,
    count(CASE WHEN event_type = 'Linkedin Sent Contact' THEN 1 END) AS ac,
    count(CASE WHEN event_type = 'Linkedin inMail sent' THEN 1 END) AS ai,
    count(CASE WHEN event_type = 'Message sent' THEN 1 END) AS am
  FROM m_event WHERE automation_step_order IS NOT NULL AND automation_flow_name IS NOT NULL
  GROUP BY candidate_id),
note_days AS (
  SELECT candidate, max({_day('Created_Date')}) AS nd FROM screen_note GROUP BY candidate),
view_days AS (
  SELECT talent_id, max(CAST(date_created AS DATE)) AS vd FROM m_event
  WHERE event_type = 'Linkedin Visited Profile' GROUP BY talent_id),
stage_raw AS (
  SELECT r.candidate_id, r.stage_current_type, r.stage_current, {_day('r.Created_Date')} AS date_created,
    v.vd AS viewed,
    CASE WHEN r.stage_rank >= 1 THEN mv.mc END AS dc, CASE WHEN r.stage_rank >= 2 THEN mv.ms END AS ds,
    coalesce(mv.mev, n.nd) AS dsa, CASE WHEN r.stage_rank >= 3 THEN mv.mi END AS di,
    CASE WHEN r.stage_rank >= 4 THEN mv.mo END AS dof, CASE WHEN r.stage_rank = 5 THEN mv.mh END AS dh,
    CAST(coalesce(a.ae, 0) AS INTEGER) AS automation_emails,
    CAST(coalesce(a.ac, 0) AS INTEGER) AS automation_connections,
    CAST(coalesce(a.ai, 0) AS INTEGER) AS automation_inmails,
    CAST(coalesce(a.am, 0) AS INTEGER) AS automation_messages
  FROM cand_rank r
  LEFT JOIN cand_moves mv ON mv.candidate_id = r.candidate_id
  LEFT JOIN cand_auto a ON a.candidate_id = r.candidate_id
  LEFT JOIN note_days n ON n.candidate = r.candidate_id
  LEFT JOIN view_days v ON v.talent_id = r.Talent),
m_stage AS (
  SELECT candidate_id, stage_current_type, stage_current, date_created,
    CASE WHEN viewed IS NULL THEN coalesce(dc, ds, dsa, di, dof, dh)
         WHEN coalesce(dc, ds, dsa, di, dof, dh) IS NULL THEN viewed
         ELSE least(viewed, coalesce(dc, ds, dsa, di, dof, dh)) END AS date_lnkdin_viewed,
    coalesce(dc, ds, dsa, di, dof, dh) AS date_contacted, coalesce(ds, dsa, di, dof, dh) AS date_screen,
    coalesce(dsa, di, dof, dh) AS date_screen_actual, coalesce(di, dof, dh) AS date_interview,
    coalesce(dof, dh) AS date_offer, dh AS date_hired,
    automation_emails, automation_connections, automation_inmails, automation_messages
  FROM stage_raw),
m_screen AS (
  SELECT s._id AS screen_id, s.candidate AS candidate_id, {_day('s.Created_Date')} AS date_created,
    s.Current_salary AS current_salary, c1.name AS current_salary_currency, s.desired_salary,
    c2.name AS desired_salary_currency, s.Location AS location, s.rating, s.recruiter AS user_recruiter,
    rl.name AS relocation, st.name AS salary_type, np.name AS start_date, vi.name AS visa
  FROM screen_note s
  LEFT JOIN lookup c1 ON c1._id = s.Current_salary_currency AND c1.kind = 'Salary_currency'
  LEFT JOIN lookup c2 ON c2._id = s.Desired_salary_currency AND c2.kind = 'Salary_currency'
  LEFT JOIN lookup st ON st._id = s.Salary_type AND st.kind = 'SalaryType'
  LEFT JOIN lookup rl ON rl._id = s.relocation_dropdown AND rl.kind = 'recruiter_screen_relocation_dropdown'
  LEFT JOIN lookup np ON np._id = s.start_date_dropdown AND np.kind = 'recruiter_screen_notice_period_dropdown'
  LEFT JOIN lookup vi ON vi._id = s.visa_dropdown AND vi.kind = 'recruiter_screen_visa_dropdown'),
x_candidates AS (
  SELECT c.* EXCLUDE (hired_salary, candidate_ats_id), s.* EXCLUDE (candidate_id),
    j.client_id, j.job_recruiter, j.job_sourcer, cl.client_name, j.job_title
  FROM m_candidate c JOIN m_stage s ON s.candidate_id = c.candidate_id
  LEFT JOIN m_job j ON j.job_id = c.job_id
  LEFT JOIN m_client cl ON cl.client_id = j.client_id),
x_jobs AS (
  SELECT j.job_id, j.job_title, j.client_id, cl.client_name, j.job_recruiter, j.job_sourcer, j.date_created,
    j.is_job_archived, j.test
  FROM m_job j LEFT JOIN m_client cl ON cl.client_id = j.client_id),
x_clients AS (SELECT * FROM m_client WHERE client_name IS NOT NULL AND client_name <> '--None--'),
x_events_monthly AS (
  SELECT strftime(date_created, '%Y-%m') AS period, who_event_created_for AS recruiter, event_type, job_id,
    CAST(count(*) AS INTEGER) AS count,
    CAST(count(CASE WHEN is_event_duplicated THEN 1 END) AS INTEGER) AS duplicates,
    CAST(count(CASE WHEN automation_is_message_read THEN 1 END) AS INTEGER) AS reads,
    CAST(count(CASE WHEN automation_is_message_replied THEN 1 END) AS INTEGER) AS replies
  FROM m_event WHERE NOT is_event_duplicated GROUP BY ALL),
active_c AS (
  SELECT * FROM x_candidates WHERE NOT is_candidate_archived AND NOT is_candidate_disqualified),
hires_c AS (
  SELECT *, date_hired - date_created AS tth FROM active_c
  WHERE stage_current_type = 'Hired' AND date_created IS NOT NULL AND date_hired IS NOT NULL),
open_jobs AS (SELECT * FROM x_jobs WHERE NOT is_job_archived AND (test IS NULL OR NOT test))
"""


def _with(select: str) -> str:
    return f"WITH {MODEL_CTES}\n{select}"


EVENT_DETAIL_COLS = ("event_id, candidate_id, talent_id, job_id, date_created, event_type, moved_to_stage, "
                     "moved_to_stageType, who_created_event, who_event_created_for, automation_flow_name, "
                     "automation_step_name, automation_is_message_read, automation_is_message_replied, "
                     "is_event_createdby_ai, is_event_duplicated")

# ---- model tables and their building blocks
CANDIDATE_SNAPSHOT_SQL = _with("SELECT * FROM cand_snap")
TALENT_SNAPSHOT_SQL = _with("SELECT * FROM tal_snap")
FLAG_EVENT_DUPLICATES_SQL = _with("SELECT _id AS event_id, is_dup AS is_event_duplicated FROM ev_dup")
DROP_DELETED_EVENTS_SQL = _with("SELECT _id AS event_id FROM ev_live")
RESOLVE_EVENT_KEYS_SQL = _with("""
SELECT e._id AS event_id, nullif(e.Candidate, '') AS candidate_id,
  CASE WHEN e.talent IS NOT NULL AND e.talent <> '' THEN e.talent ELSE c.Talent END AS talent_id,
  CASE WHEN e.job IS NOT NULL AND e.job <> '' THEN e.job
       WHEN c._id IS NULL THEN NULL WHEN c.Job = '' THEN '--None--' ELSE c.Job END AS job_id,
  e.t AS date_created
FROM ev_dup e LEFT JOIN cand_snap c ON c._id = nullif(e.Candidate, '')""")
FIRST_TOUCH_SQL = _with("SELECT event_id, who_created_event_first FROM m_event")
ATTACH_MESSAGE_VERSION_SQL = _with("SELECT event_id, automation_message_version_id FROM m_event")
FLAG_ENGAGEMENT_SQL = _with(
    "SELECT event_id, automation_is_message_read, automation_is_message_replied FROM m_event")
CURRENT_ROLES_SQL = _with("SELECT * FROM cur_roles")
ASSIGN_ATS_ID_SQL = _with("SELECT * FROM ats_ids")
NORMALIZE_PROFILE_URL_SQL = _with("SELECT _id AS talent_id, linkedin_link FROM tal_base")
FLAG_TALENT_DUPLICATES_SQL = _with("SELECT _id AS talent_id, is_dup AS is_talent_duplicated FROM tal_dup")
FLAG_EMAIL_DUPLICATES_SQL = _with("SELECT email_id, is_email_duplicated FROM m_email")
FLAG_CANDIDATE_DUPLICATES_SQL = _with("SELECT _id AS candidate_id, is_dup AS is_candidate_duplicated FROM cand_dup")
FLAG_AI_CANDIDATES_SQL = _with("SELECT candidate_id, is_candidate_createdby_ai FROM m_candidate")
RANK_STAGE_SQL = _with("SELECT candidate_id, stage_current, stage_current_type, stage_rank FROM cand_rank")
STAGE_DATES_SQL = _with("""
SELECT r.candidate_id, CASE WHEN r.stage_rank >= 1 THEN mv.mc END AS date_contacted,
  CASE WHEN r.stage_rank >= 2 THEN mv.ms END AS date_screen,
  CASE WHEN r.stage_rank >= 3 THEN mv.mi END AS date_interview,
  CASE WHEN r.stage_rank >= 4 THEN mv.mo END AS date_offer,
  CASE WHEN r.stage_rank = 5 THEN mv.mh END AS date_hired
FROM cand_rank r LEFT JOIN cand_moves mv ON mv.candidate_id = r.candidate_id""")
ACTUAL_SCREEN_DATES_SQL = _with("SELECT candidate_id, dsa AS date_screen_actual FROM stage_raw")
PROFILE_VIEW_DATES_SQL = _with("SELECT candidate_id, viewed AS date_lnkdin_viewed FROM stage_raw")
AUTOMATION_COUNTS_SQL = _with("""
SELECT candidate_id, automation_emails, automation_connections, automation_inmails, automation_messages
FROM stage_raw""")
BUILD_JOB_SQL = _with("SELECT * FROM m_job")
BUILD_USER_SQL = _with("SELECT * FROM m_user")
BUILD_CLIENT_SQL = _with("SELECT * FROM m_client")
BUILD_JOB_GOAL_SQL = _with("SELECT * FROM m_goal")
BUILD_TALENT_SQL = _with("SELECT * FROM m_talent")
BUILD_EMAIL_SQL = _with("SELECT * FROM m_email")
BUILD_EVENT_SQL = _with("SELECT * FROM m_event")
BUILD_CANDIDATE_SQL = _with("SELECT * FROM m_candidate")
BUILD_CANDIDATE_STAGE_SQL = _with("SELECT * FROM m_stage")
BUILD_SCREEN_SQL = _with("SELECT * FROM m_screen")
DATASET_SUMMARY_SQL = _with("""
SELECT 'final_job' AS table_name, count(*)::BIGINT AS rows FROM m_job
UNION ALL SELECT 'final_user', count(*) FROM m_user
UNION ALL SELECT 'final_client', count(*) FROM m_client
UNION ALL SELECT 'final_job_goals', count(*) FROM m_goal
UNION ALL SELECT 'final_talent', count(*) FROM m_talent
UNION ALL SELECT 'final_email', count(*) FROM m_email
UNION ALL SELECT 'final_event', count(*) FROM m_event
UNION ALL SELECT 'final_candidate', count(*) FROM m_candidate
UNION ALL SELECT 'final_candidate_stage', count(*) FROM m_stage
UNION ALL SELECT 'final_screen', count(*) FROM m_screen""")

# ---- marts
MART_CANDIDATES_SQL = _with("SELECT * FROM x_candidates")
MART_JOBS_SQL = _with("SELECT * FROM x_jobs")
MART_RECENT_JOBS_SQL = _with("""
SELECT x.*, j.job_category, j.job_subcategory, j.job_location, j.user_hiring_manager, j.is_external_recruiter,
  j.executive_search
FROM x_jobs x JOIN m_job j ON j.job_id = x.job_id
WHERE (x.test IS NULL OR NOT x.test)
  AND (x.date_created >= DATE '2024-01-01'
       OR EXISTS (SELECT 1 FROM m_stage s WHERE s.date_created >= DATE '2025-01-01'))""")
MART_EVENTS_DETAIL_SQL = _with(f"""
SELECT {EVENT_DETAIL_COLS} FROM m_event
WHERE NOT is_event_duplicated AND CAST(date_created AS DATE) >= DATE '2025-01-01'""")
MART_EVENTS_RECENT_SQL = _with(f"""
SELECT {EVENT_DETAIL_COLS} FROM m_event
WHERE NOT is_event_duplicated AND CAST(date_created AS DATE) >= DATE '2026-07-15' - INTERVAL 90 DAY""")
MART_CLIENTS_SQL = _with("SELECT * FROM x_clients")
MART_SCREENS_SQL = _with("SELECT * FROM m_screen")
MART_USERS_SQL = _with("SELECT * FROM m_user")
MART_JOB_GOALS_SQL = _with("SELECT * FROM m_goal")
EVENTS_MONTHLY_SQL = _with("SELECT * FROM x_events_monthly")

# ---- reports
MONTH_OPTIONS_SQL = _with("""
SELECT DISTINCT month FROM (
  SELECT period AS month FROM x_events_monthly
  UNION ALL SELECT strftime(date_created, '%Y-%m') FROM x_candidates) WHERE month IS NOT NULL""")
RECRUITER_OPTIONS_SQL = _with("SELECT user_id, user_name FROM m_user WHERE user_name IS NOT NULL")
CLIENT_OPTIONS_SQL = _with("""
SELECT DISTINCT client_id, client_name FROM x_jobs
WHERE (test IS NULL OR NOT test) AND client_name IS NOT NULL""")
OVERVIEW_KPIS_SQL = _with("""
SELECT (SELECT count(*) FROM open_jobs)::INTEGER AS open_roles,
  (SELECT count(*) FROM active_c)::INTEGER AS active_candidates,
  (SELECT count(*) FROM active_c WHERE stage_current_type = 'Hired')::INTEGER AS hires,
  (SELECT count(*) FROM m_screen)::INTEGER AS screens""")
FUNNEL_SQL = _with("""
SELECT s.position, s.name, CAST((SELECT count(*) FROM active_c c WHERE c.stage_current_type = s.name) AS INTEGER)
  AS value
FROM (VALUES (1, 'Contacted'), (2, 'Positive Response'), (3, 'Recruiter Screen'), (4, 'Interview'),
             (5, 'Offer'), (6, 'Hired')) s(position, name)""")
HIRING_TREND_SQL = _with("""
SELECT strftime(date_hired, '%Y-%m') AS month, count(*)::INTEGER AS hires
FROM active_c WHERE date_hired IS NOT NULL GROUP BY 1""")
RECRUITER_ACTIVITY_SQL = _with("""
, by_type AS (
  SELECT u.user_name AS name, e.event_type, sum(e.count)::BIGINT AS events
  FROM x_events_monthly e JOIN m_user u ON u.user_id = e.recruiter
  WHERE e.period >= '2025-01' AND u.user_name IS NOT NULL AND u.user_name <> ''
  GROUP BY 1, 2),
totals AS (SELECT name, sum(events)::BIGINT AS total FROM by_type GROUP BY name),
top AS (SELECT name, total FROM totals ORDER BY total DESC, name ASC LIMIT 8)
SELECT b.name, b.event_type, b.events, t.total FROM by_type b JOIN top t ON t.name = b.name""")
AVG_TIME_TO_HIRE_SQL = _with(
    "SELECT CAST(coalesce(round_even(avg(tth), 0), 0) AS INTEGER) AS avg_tth FROM hires_c")
_JOB_STAGE_SELECT = """
SELECT j.job_id, j.job_title, j.client_name, j.date_created, r.user_name AS recruiter_name,
  s.user_name AS sourcer_name,
  CAST((SELECT count(*) FROM active_c c WHERE c.job_id = j.job_id AND c.stage_current_type = 'Contacted') AS INTEGER) AS contacted,
  CAST((SELECT count(*) FROM active_c c WHERE c.job_id = j.job_id AND c.stage_current_type = 'Recruiter Screen') AS INTEGER) AS screen,
  CAST((SELECT count(*) FROM active_c c WHERE c.job_id = j.job_id AND c.stage_current_type = 'Interview') AS INTEGER) AS interview,
  CAST((SELECT count(*) FROM active_c c WHERE c.job_id = j.job_id AND c.stage_current_type = 'Offer') AS INTEGER) AS offer,
  CAST((SELECT count(*) FROM active_c c WHERE c.job_id = j.job_id AND c.stage_current_type = 'Hired') AS INTEGER) AS hired,
  CAST(DATE '2026-07-15' - j.date_created AS INTEGER) AS days_open{extra}
FROM open_jobs j
LEFT JOIN m_user r ON r.user_id = j.job_recruiter
LEFT JOIN m_user s ON s.user_id = j.job_sourcer"""
OPEN_JOB_STAGES_SQL = _with(_JOB_STAGE_SELECT.format(extra=""))
JOB_DETAIL_SQL = _with(_JOB_STAGE_SELECT.format(extra=""",
  CAST((SELECT count(DISTINCT c.candidate_id) FROM active_c c WHERE c.job_id = j.job_id) AS INTEGER) AS total_candidates"""))
JOB_HEALTH_SQL = _with(f"""
SELECT job_id, screen, hired,
  CASE WHEN (screen >= 25 AND hired = 0) OR (hired > 0 AND screen > 32 * hired) THEN 'red' ELSE 'green' END AS health
FROM ({_JOB_STAGE_SELECT.format(extra="")})""")
_PERFORMANCE = """
SELECT u.user_id, u.user_name AS name,
  CAST((SELECT count(*) FROM m_screen s WHERE s.user_recruiter = u.user_id) AS INTEGER) AS screens,
  CAST((SELECT count(*) FROM active_c c WHERE c.candidate_sourcer = u.user_id) AS INTEGER) AS sourced,
  CAST((SELECT count(*) FROM active_c c JOIN x_jobs j ON j.job_id = c.job_id
        WHERE c.stage_current_type = 'Hired' AND j.job_recruiter = u.user_id) AS INTEGER) AS hires,
  CAST(coalesce((SELECT sum(e.count) FROM x_events_monthly e WHERE e.recruiter = u.user_id), 0) AS INTEGER) AS events
FROM m_user u WHERE u.user_name IS NOT NULL"""
RECRUITER_PERFORMANCE_SQL = _with(f"""
SELECT *, CASE WHEN screens = 0 THEN 0.0 ELSE ((200 * hires + screens) // (2 * screens)) / 100.0 END AS ratio
FROM ({_PERFORMANCE}) WHERE screens + sourced + hires + events <> 0""")
TOP_RECRUITERS_SQL = _with(f"""
SELECT *, CASE WHEN screens = 0 THEN 0.0 ELSE ((200 * hires + screens) // (2 * screens)) / 100.0 END AS ratio
FROM ({_PERFORMANCE}) WHERE screens + sourced + hires + events <> 0
ORDER BY hires DESC, name ASC, user_id ASC LIMIT 10""")
_DELIVERY = """
SELECT cl.client_id, cl.client_name AS name,
  CAST(count(DISTINCT CASE WHEN NOT j.is_job_archived THEN j.job_id END) AS INTEGER) AS open_roles,
  CAST(count(DISTINCT c.candidate_id) AS INTEGER) AS pipeline_candidates,
  CAST(count(DISTINCT CASE WHEN c.stage_current_type = 'Hired' THEN c.candidate_id END) AS INTEGER) AS hires
FROM x_clients cl
LEFT JOIN x_jobs j ON j.client_id = cl.client_id AND (j.test IS NULL OR NOT j.test)
LEFT JOIN active_c c ON c.job_id = j.job_id
GROUP BY cl.client_id, cl.client_name
HAVING count(DISTINCT CASE WHEN NOT j.is_job_archived THEN j.job_id END) > 0
    OR count(DISTINCT c.candidate_id) > 0"""
CLIENT_DELIVERY_SQL = _with(_DELIVERY)
CLIENT_HIRING_VELOCITY_SQL = _with(f"""
, h AS (
  SELECT j.client_id, j.job_id, c.date_hired - j.date_created AS days
  FROM active_c c JOIN x_jobs j ON j.job_id = c.job_id
  WHERE c.stage_current_type = 'Hired' AND (j.test IS NULL OR NOT j.test))
SELECT d.*, CAST((SELECT count(DISTINCT job_id) FROM h WHERE h.client_id = d.client_id) AS INTEGER) AS filled_jobs,
  CAST((SELECT round_even(avg(days), 0) FROM h WHERE h.client_id = d.client_id) AS INTEGER) AS avg_days_to_fill,
  CASE WHEN open_roles > 0 THEN ((200 * pipeline_candidates + open_roles) // (2 * open_roles)) / 100.0 END
    AS candidates_per_role
FROM ({_DELIVERY}) d""")
TOP_CLIENTS_SQL = _with(f"SELECT * FROM ({_DELIVERY}) WHERE hires >= 1 ORDER BY hires DESC, name, client_id LIMIT 10")
_GOALS = """
SELECT j.client_id, sum(g.goal_number)::BIGINT AS total_goal,
  CAST(count(DISTINCT c.candidate_id) AS INTEGER) AS filled
FROM m_goal g JOIN x_jobs j ON j.job_id = g.job_id
LEFT JOIN x_candidates c ON c.job_id = g.job_id AND c.stage_current_type = 'Hired'
GROUP BY j.client_id"""
CLIENT_GOALS_SQL = _with(_GOALS)
# Goals counted once each; filled counts the distinct hires on the client's jobs that have a goal.
_GOALS_ONCE = """
SELECT j.client_id, sum(g.goal_number)::BIGINT AS total_goal,
  CAST((SELECT count(DISTINCT c.candidate_id) FROM x_candidates c
        WHERE c.stage_current_type = 'Hired' AND c.job_id IN (
          SELECT g2.job_id FROM m_goal g2 JOIN x_jobs j2 ON j2.job_id = g2.job_id
          WHERE j2.client_id IS NOT DISTINCT FROM j.client_id)) AS INTEGER) AS filled
FROM m_goal g JOIN x_jobs j ON j.job_id = g.job_id
GROUP BY j.client_id"""


def _fill_rate(goals: str) -> str:
    return _with(f"""
, d AS ({_DELIVERY}), g AS ({goals}),
r AS (
  SELECT d.*, CASE WHEN g.client_id IS NULL THEN 0 ELSE g.total_goal END AS goal,
    CAST(coalesce(g.filled, 0) AS INTEGER) AS filled
  FROM d LEFT JOIN g ON g.client_id = d.client_id),
f AS (
  SELECT *, CASE WHEN goal > 0 THEN ((2000 * filled + goal) // (2 * goal)) / 10.0 ELSE 0.0 END AS fill_rate FROM r)
SELECT *, CASE WHEN fill_rate >= 120 THEN 'green' WHEN fill_rate >= 100 THEN 'light green'
               WHEN fill_rate >= 75 THEN 'yellow' WHEN fill_rate >= 50 THEN 'orange' ELSE 'red' END AS band
FROM f""")


CLIENT_FILL_RATE_SQL = _fill_rate(_GOALS)
CLIENT_FILL_RATE_GOALS_ONCE_SQL = _fill_rate(_GOALS_ONCE)
FILTER_PERIOD_SQL = _with("""
SELECT candidate_id, date_created FROM x_candidates
WHERE date_created BETWEEN DATE '2026-01-01' AND DATE '2026-07-15'""")
TIME_TO_HIRE_MONTHLY_SQL = _with("""
SELECT strftime(date_hired, '%Y-%m') AS month, CAST(round_even(avg(tth), 0) AS INTEGER) AS avg_tth,
  min(tth)::INTEGER AS min_tth, max(tth)::INTEGER AS max_tth, count(*)::INTEGER AS hires
FROM hires_c WHERE tth > 0 AND tth < 365 GROUP BY 1""")
STAGE_DURATIONS_SQL = _with("""
SELECT step, position, days FROM (
  SELECT 'created_to_contacted' AS step, 1 AS position,
         CAST(round_even(avg(date_contacted - date_created), 0) AS INTEGER) AS days FROM hires_c
  UNION ALL SELECT 'contacted_to_screen', 2, CAST(round_even(avg(date_screen - date_contacted), 0) AS INTEGER) FROM hires_c
  UNION ALL SELECT 'screen_to_interview', 3, CAST(round_even(avg(date_interview - date_screen), 0) AS INTEGER) FROM hires_c
  UNION ALL SELECT 'interview_to_offer', 4, CAST(round_even(avg(date_offer - date_interview), 0) AS INTEGER) FROM hires_c
  UNION ALL SELECT 'offer_to_hired', 5, CAST(round_even(avg(date_hired - date_offer), 0) AS INTEGER) FROM hires_c)
WHERE days > 0""")
TIME_TO_HIRE_KPIS_SQL = _with("""
SELECT CAST(coalesce(round_even(avg(tth), 0), 0) AS INTEGER) AS avg_tth,
  CAST(coalesce(round_even(avg(date_screen - date_contacted), 0), 0) AS INTEGER) AS avg_contact_to_screen,
  CAST(coalesce(round_even(avg(date_offer - date_interview), 0), 0) AS INTEGER) AS avg_interview_to_offer
FROM hires_c""")
NEWEST_CANDIDATES_SQL = _with(f"""
SELECT _id, {_ts('Created_Date')} AS created FROM cand_snap
ORDER BY created DESC NULLS LAST, _id DESC LIMIT 50000""")
SCOPE_EXTRACT_SQL = _with(f"""
SELECT 'candidate' AS table_name, count(*)::BIGINT AS rows FROM cand_snap
  WHERE {_ts('Modified_Date')} > TIMESTAMP '2025-01-01 00:00:00'
UNION ALL SELECT 'talent', count(*) FROM tal_snap WHERE {_ts('Modified_Date')} > TIMESTAMP '2025-01-01 00:00:00'
UNION ALL SELECT 'screen_note', count(*) FROM screen_note WHERE {_ts('Modified_Date')} > TIMESTAMP '2025-01-01 00:00:00'
UNION ALL SELECT 'hiring_event', count(*) FROM ev_raw WHERE {_ts('Created_Date')} > TIMESTAMP '2025-01-01 00:00:00'
UNION ALL SELECT 'talent_email', count(*) FROM talent_email WHERE {_ts('Created_Date')} > TIMESTAMP '2025-01-01 00:00:00'
UNION ALL SELECT 'outreach_message', count(*) FROM outreach_message
  WHERE {_ts('Created_Date')} > TIMESTAMP '2025-01-01 00:00:00'
UNION ALL SELECT 'company', count(*) FROM company WHERE client IN {_LOOSE}""")
CHANGED_SINCE_SQL = f"""
WITH rows AS (
  SELECT DISTINCT _id, batch_id, {_ts('Modified_Date')} AS modified FROM candidate
  WHERE {_ts('Modified_Date')} > TIMESTAMP '2026-06-01 00:00:00')
SELECT r.*, coalesce((SELECT max(modified) FROM rows), TIMESTAMP '2026-06-01 00:00:00') AS next_mark FROM rows r"""
EVENTS_BY_MONTH_SQL = """
SELECT CASE WHEN Created_Date IS NULL OR length(Created_Date) < 7 THEN 'unknown'
            ELSE replace(left(Created_Date, 7), '-', '') END AS month, count(*)::BIGINT AS rows
FROM hiring_event GROUP BY 1"""

_RECENT_JOBS = """
SELECT x.job_id FROM x_jobs x
WHERE (x.test IS NULL OR NOT x.test)
  AND (x.date_created >= DATE '2024-01-01'
       OR EXISTS (SELECT 1 FROM m_stage s WHERE s.date_created >= DATE '2025-01-01'))"""
PUBLISH_PARQUET_MARTS_SQL = _with("""
SELECT 'candidates' AS mart, CAST(count(*) AS BIGINT) AS rows FROM x_candidates
UNION ALL SELECT 'events_monthly', count(*) FROM x_events_monthly
UNION ALL SELECT 'events_detail', count(*) FROM m_event WHERE NOT is_event_duplicated
UNION ALL SELECT 'jobs', count(*) FROM x_jobs
UNION ALL SELECT 'clients', count(*) FROM x_clients
UNION ALL SELECT 'screens', count(*) FROM m_screen
UNION ALL SELECT 'users', count(*) FROM m_user
UNION ALL SELECT 'job_goals', count(*) FROM m_goal""")
PUBLISH_JSON_MARTS_SQL = _with(f"""
SELECT 'candidates' AS mart, CAST(count(*) AS BIGINT) AS rows FROM x_candidates WHERE date_created >= DATE '2025-01-01'
UNION ALL SELECT 'recent_jobs', count(*) FROM ({_RECENT_JOBS})
UNION ALL SELECT 'events_monthly', count(*) FROM x_events_monthly WHERE period >= '2025-01'
UNION ALL SELECT 'events_recent', count(*) FROM m_event
  WHERE NOT is_event_duplicated AND CAST(date_created AS DATE) >= DATE '2026-07-15' - INTERVAL 90 DAY
UNION ALL SELECT 'clients', count(*) FROM x_clients
UNION ALL SELECT 'screens', count(*) FROM m_screen WHERE date_created >= DATE '2025-01-01'
UNION ALL SELECT 'users', count(*) FROM m_user
UNION ALL SELECT 'job_goals', count(*) FROM m_goal""")

# Default plan: start 2025-01, every 2025 month already landed, as-of 2026-07-15 (its month is partial).
BACKFILL_MONTHS_SQL = f"""
WITH months AS (
  SELECT strftime(d, '%Y-%m') AS month, CAST(d AS TIMESTAMP) AS window_start,
    CAST(d + INTERVAL 1 MONTH AS TIMESTAMP) AS window_end
  FROM range(DATE '2026-01-01', DATE '2026-08-01', INTERVAL 1 MONTH) t(d)),
ev AS (SELECT DISTINCT _id, {_ts('Created_Date')} AS t FROM (SELECT DISTINCT * FROM hiring_event))
SELECT m.month, m.window_start, m.window_end, CAST(count(ev._id) AS BIGINT) AS events
FROM months m LEFT JOIN ev ON ev.t >= m.window_start AND ev.t < m.window_end
GROUP BY ALL"""
# Merging every later batch into the snapshot at the median batch gives the snapshot of all batches.
MERGE_CANDIDATE_CHANGES_SQL = CANDIDATE_SNAPSHOT_SQL
BUILD_MODELS_SQL = DATASET_SUMMARY_SQL

_HALF_UP = "CASE WHEN {d} <> 0 THEN floor(({s} * 2 * {n} + {d}) / (2 * {d})) / {s} END"


def _half_up(n: str, d: str, places: int) -> str:
    """n / d rounded half up to ``places`` decimals with integer arithmetic."""
    return _HALF_UP.format(n=n, d=d, s=10 ** places)


_CONV = """SELECT count(date_contacted) AS n0, count(date_screen) AS n1, count(date_screen_actual) AS n2,
  count(date_interview) AS n3, count(date_offer) AS n4, count(date_hired) AS n5 FROM x_candidates"""
STAGE_CONVERSION_SQL = _with(f"""
, c AS ({_CONV}),
steps AS (
  SELECT 'Contacted' AS step, 1 AS position, n0 AS reached, NULL AS previous, n5 AS hires FROM c
  UNION ALL SELECT 'Recruiter Screen', 2, n1, n0, n5 FROM c
  UNION ALL SELECT 'Screen Done', 3, n2, n1, n5 FROM c
  UNION ALL SELECT 'Interview', 4, n3, n2, n5 FROM c
  UNION ALL SELECT 'Offer', 5, n4, n3, n5 FROM c
  UNION ALL SELECT 'Hired', 6, n5, n4, n5 FROM c)
SELECT step, position, CAST(reached AS BIGINT) AS reached, {_half_up('reached * 100', 'previous', 1)} AS rate,
  {_half_up('reached', 'hires', 1)} AS per_hire
FROM steps""")
CONVERSION_TREND_SQL = _with(f"""
, s AS (
  SELECT strftime(m.date_created, '%Y-%m') AS month, r.stage_rank AS rk, m.*
  FROM m_stage m JOIN cand_rank r ON r.candidate_id = m.candidate_id),
p(position, step) AS (VALUES (1, 'Contacted'), (2, 'Screen Scheduled'), (3, 'Screen Completed'), (4, 'Interview'),
  (5, 'Offer'), (6, 'Hired')),
n AS (
  SELECT month, position, step, count(*) AS everyone, count(CASE position
    WHEN 1 THEN CASE WHEN date_contacted IS NOT NULL OR rk >= 1 THEN 1 END
    WHEN 2 THEN CASE WHEN date_screen IS NOT NULL OR rk >= 2 THEN 1 END
    WHEN 3 THEN CASE WHEN date_screen_actual IS NOT NULL OR rk >= 3 THEN 1 END
    WHEN 4 THEN CASE WHEN date_interview IS NOT NULL OR rk >= 3 THEN 1 END
    WHEN 5 THEN CASE WHEN date_offer IS NOT NULL OR rk >= 4 THEN 1 END
    ELSE CASE WHEN date_hired IS NOT NULL OR rk >= 5 THEN 1 END END) AS reached
  FROM s, p GROUP BY ALL),
w AS (
  SELECT *, coalesce(lag(reached) OVER (PARTITION BY month ORDER BY position), everyone) AS before,
    last_value(reached) OVER (PARTITION BY month ORDER BY position
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS hired FROM n)
SELECT month, position, step, reached::INTEGER AS reached, {_half_up('reached * 100', 'before', 1)} AS rate,
  {_half_up('reached', 'hired', 1)} AS per_hire FROM w""")
OUTREACH_PERFORMANCE_SQL = _with(f"""
SELECT automation_flow_name AS flow, automation_step_name AS step, event_type,
  automation_message_version_id AS version, count(*) AS sent, count(DISTINCT candidate_id) AS candidates,
  count(CASE WHEN automation_is_message_read THEN 1 END) AS reads,
  count(CASE WHEN automation_is_message_replied THEN 1 END) AS replies,
  {_half_up('count(CASE WHEN automation_is_message_replied THEN 1 END) * 100', 'count(*)', 1)} AS reply_rate
FROM m_event WHERE NOT is_event_duplicated
  AND event_type IN ('Email Sent', 'Linkedin Sent Contact', 'Linkedin inMail sent', 'Message sent') GROUP BY 1, 2, 3, 4""")
HIRING_MANAGER_DECISIONS_SQL = _with(f"""
, d AS (
  SELECT h._id AS manager_id, coalesce(h.Name, '-not available-') AS name,
    CASE WHEN r.stage_rank >= 4 THEN 1
      WHEN c.is_candidate_archived OR c.is_candidate_disqualified THEN
        CASE WHEN r.stage_rank = 3 THEN 2 WHEN c.date_screen_actual IS NOT NULL THEN 3 ELSE 4 END
      ELSE 5 END AS k
  FROM x_candidates c JOIN cand_rank r ON r.candidate_id = c.candidate_id
  LEFT JOIN job j ON j._id = c.job_id LEFT JOIN hiring_manager h ON h._id = j.HiringManager)
SELECT manager_id, name, count(*)::INTEGER AS candidates, sum((k = 1)::INT)::INTEGER AS accepted,
  sum((k = 2)::INT)::INTEGER AS rejected_met, sum((k = 3)::INT)::INTEGER AS rejected_unmet,
  sum((k = 4)::INT)::INTEGER AS rejected_other, sum((k = 5)::INT)::INTEGER AS open,
  {_half_up('sum((k = 1)::INT) * 100', 'sum((k <= 3)::INT)', 1)} AS acceptance_rate FROM d GROUP BY 1, 2""")
MONTH_LABELS_SQL = _with("""
SELECT DISTINCT month, strftime(strptime(month || '-01', '%Y-%m-%d'), '%b %y') AS label FROM (
  SELECT period AS month FROM x_events_monthly
  UNION ALL SELECT strftime(date_created, '%Y-%m') FROM x_candidates
  UNION ALL SELECT strftime(date_hired, '%Y-%m') FROM active_c) WHERE month IS NOT NULL""")
LOST_REASONS_SQL = _with("""
SELECT reason_not_interested AS reason, CAST(count(*) AS BIGINT) AS lost,
  CAST(count(CASE WHEN is_candidate_disqualified THEN 1 END) AS BIGINT) AS disqualified,
  CAST(count(CASE WHEN is_candidate_archived THEN 1 END) AS BIGINT) AS archived
FROM x_candidates WHERE is_candidate_archived OR is_candidate_disqualified GROUP BY reason_not_interested""")
SOURCE_EFFECTIVENESS_SQL = _with(f"""
SELECT source, CAST(count(*) AS BIGINT) AS candidates,
  CAST(count(CASE WHEN NOT is_candidate_archived AND NOT is_candidate_disqualified THEN 1 END) AS BIGINT) AS active,
  CAST(count(date_screen) AS BIGINT) AS screened,
  CAST(count(CASE WHEN stage_current_type = 'Hired' THEN 1 END) AS BIGINT) AS hired,
  {_half_up("count(CASE WHEN stage_current_type = 'Hired' THEN 1 END) * 100", 'count(*)', 1)} AS hire_rate
FROM x_candidates GROUP BY source""")

NEWEST_TALENT_SQL = _with(f"""
SELECT _id, {_ts('Created_Date')} AS created FROM tal_snap
ORDER BY created DESC NULLS LAST, _id DESC LIMIT 50000""")
NEWEST_MESSAGES_SQL = f"""
SELECT _id, {_ts('Created_Date')} AS created FROM outreach_message
ORDER BY created DESC NULLS LAST, _id DESC LIMIT 10000"""

# Recent jobs where the activity test asks for a recent candidate on the job itself.
RECENT_JOBS_PER_JOB_SQL = _with("""
SELECT x.*, j.job_category, j.job_subcategory, j.job_location, j.user_hiring_manager, j.is_external_recruiter,
  j.executive_search
FROM x_jobs x JOIN m_job j ON j.job_id = x.job_id
WHERE (x.test IS NULL OR NOT x.test)
  AND (x.date_created >= DATE '2024-01-01'
       OR EXISTS (SELECT 1 FROM m_stage s JOIN m_candidate c ON c.candidate_id = s.candidate_id
                  WHERE c.job_id = x.job_id AND s.date_created >= DATE '2025-01-01'))""")

# ---- what happened when
_ANSWERED_BY = """CASE {c} WHEN 'Email Sent' THEN 'Email Replied' WHEN 'Linkedin Sent Contact' THEN 'Linkedin Responded'
  WHEN 'Message sent' THEN 'Linkedin Responded' WHEN 'Linkedin inMail sent' THEN 'Linkedin inMail received' END"""
REPLY_ATTRIBUTION_SQL = _with(f"""
SELECT event_id, candidate_id, reply_type, replied_at, sent_event_id, sent_type, sent_at, sender, flow, step,
  epoch_us(replied_at - sent_at) / 3600000000.0 AS hours
FROM (
  SELECT r.event_id, r.candidate_id, r.event_type AS reply_type, r.date_created AS replied_at,
    s.event_id AS sent_event_id, s.event_type AS sent_type, s.date_created AS sent_at, s.who_created_event AS sender,
    s.automation_flow_name AS flow, s.automation_step_name AS step,
    row_number() OVER (PARTITION BY r.event_id ORDER BY s.date_created DESC NULLS LAST, s.event_id DESC) AS rn
  FROM m_event r LEFT JOIN m_event s ON s.candidate_id = r.candidate_id AND s.date_created < r.date_created
    AND {_ANSWERED_BY.format(c='s.event_type')} = r.event_type
  WHERE r.candidate_id IS NOT NULL AND r.date_created IS NOT NULL
    AND r.event_type IN ('Email Replied', 'Linkedin Responded', 'Linkedin inMail received'))
WHERE rn = 1""")
STAGE_PATHS_SQL = _with("""
, moves AS (
  SELECT candidate_id, event_id, date_created AS t, moved_to_stage AS stage,
    CASE WHEN moved_to_stageType = 'Offer' THEN 4 WHEN moved_to_stageType = 'Hired' THEN 5
         WHEN moved_to_stage IN ('Referred', 'Downloaded', 'Prospects', 'Applied')
              OR starts_with(moved_to_stage, 'Sourced') THEN 0
         WHEN moved_to_stageType IN ('Contacted', 'Positive Response') THEN 1
         WHEN moved_to_stageType = 'Recruiter Screen' THEN 2
         WHEN moved_to_stageType IN ('Reference Check', 'Offsite') OR contains(lower(moved_to_stageType), 'interview')
              OR contains(lower(moved_to_stage), 'interview') THEN 3 ELSE 0 END AS rank,
    row_number() OVER (PARTITION BY candidate_id ORDER BY date_created, event_id) AS i
  FROM m_event WHERE candidate_id IS NOT NULL AND date_created IS NOT NULL AND moved_to_stage IS NOT NULL),
visits AS (
  SELECT m.*, row_number() OVER (PARTITION BY candidate_id ORDER BY i) AS visit FROM moves m
  WHERE NOT EXISTS (SELECT 1 FROM moves b WHERE b.candidate_id = m.candidate_id AND b.i = m.i - 1 AND b.stage = m.stage))
SELECT v.candidate_id, CAST(v.visit AS INTEGER) AS visit, v.stage, v.t AS entered_at, n.t AS left_at,
  epoch_us(n.t - v.t) / 86400000000.0 AS days,
  EXISTS (SELECT 1 FROM visits e WHERE e.candidate_id = v.candidate_id AND e.stage = v.stage AND e.visit < v.visit)
    AS is_return,
  greatest(v.rank - coalesce(p.rank, 0) - 1, 0) AS skipped
FROM visits v LEFT JOIN visits n ON n.candidate_id = v.candidate_id AND n.visit = v.visit + 1
LEFT JOIN visits p ON p.candidate_id = v.candidate_id AND p.visit = v.visit - 1""".lstrip())
_ARRIVED = "CAST(DATE '2023-07-01' + CAST(floor((batch_id - 1) / 3) AS INTEGER) AS DATE)"
CANDIDATE_AS_OF_SQL = _with(f"""
, landed AS (SELECT DISTINCT *, {_ARRIVED} AS arrived FROM candidate),
seen AS (
  SELECT _id AS event_id, candidate_id, CAST(date_created AS DATE) AS day FROM ev_keys
  WHERE candidate_id IS NOT NULL AND date_created IS NOT NULL)
SELECT e.event_id, e.candidate_id, e.day, c.batch_id, c.Stage, c.archived, c.disqualified, c.arrived AS valid_from,
  CASE WHEN c._id IS NOT NULL THEN
    (SELECT CAST(min(l.arrived) - 1 AS DATE) FROM landed l WHERE l._id = e.candidate_id AND l.arrived > e.day) END AS valid_to
FROM seen e LEFT JOIN landed c ON c._id = e.candidate_id AND c.batch_id = (
  SELECT max(l.batch_id) FROM landed l WHERE l._id = e.candidate_id AND l.arrived <= e.day)""".lstrip())
ACTIVE_PER_DAY_SQL = f"""
WITH landed AS (
  SELECT _id, {_ARRIVED} AS arrived, arg_max(coalesce(archived <> 'True', true)
    AND coalesce(disqualified NOT IN {_LOOSE}, true), batch_id) AS active
  FROM candidate GROUP BY ALL),
days AS (SELECT CAST(unnest(generate_series(DATE '2023-06-30', DATE '2026-07-15', INTERVAL 1 DAY)) AS DATE) AS day),
states AS (
  SELECT d.day, i._id, coalesce(l.active, false) AS active
  FROM days d CROSS JOIN (SELECT DISTINCT _id FROM landed) i ASOF LEFT JOIN landed l ON l._id = i._id AND d.day >= l.arrived)
SELECT n.day, count(CASE WHEN n.active THEN 1 END) AS active,
  count(CASE WHEN n.active AND NOT b.active THEN 1 END) AS started,
  count(CASE WHEN NOT n.active AND b.active THEN 1 END) AS ended
FROM states n JOIN states b ON b._id = n._id AND b.day = n.day - 1 GROUP BY n.day"""
# ---- hiring analyses
HIRE_SURVIVAL_SQL = _with("""
, times AS (
  SELECT source, coalesce(stage_current_type = 'Hired', false) AS hired,
    CASE WHEN stage_current_type = 'Hired' THEN date_hired - date_created ELSE DATE '2026-07-15' - date_created END AS day
  FROM active_c WHERE date_created IS NOT NULL),
steps AS (
  SELECT source, day, count(*) AS hired, (SELECT count(*) FROM times a WHERE a.source IS NOT DISTINCT FROM t.source
    AND a.day >= t.day) AS at_risk
  FROM times t WHERE hired AND day >= 0 GROUP BY source, day)
SELECT source, CAST(day AS INTEGER) AS day, at_risk, hired, 1 - (
  SELECT product(1 - b.hired / b.at_risk) FROM steps b WHERE b.source IS NOT DISTINCT FROM s.source AND b.day <= s.day)
  AS hired_share
FROM steps s""".lstrip())
RECRUITER_TREND_SQL = _with("""
, months AS (SELECT CAST(unnest(generate_series(DATE '2015-01-01', DATE '2035-01-01', INTERVAL 1 MONTH)) AS DATE) AS first),
per AS (
  SELECT u.user_id, u.user_name AS name, strftime(first, '%Y-%m') AS month, first FROM m_user u CROSS JOIN months
  WHERE u.user_name IS NOT NULL),
counted AS (
  SELECT p.*,
    (SELECT count(*) FROM x_candidates c WHERE c.job_recruiter = p.user_id AND strftime(c.date_interview, '%Y-%m') = p.month)
      AS submissions,
    (SELECT count(*) FROM m_screen s WHERE s.user_recruiter = p.user_id AND strftime(s.date_created, '%Y-%m') = p.month)
      AS screens,
    (SELECT count(*) FROM active_c c WHERE c.job_recruiter = p.user_id AND c.stage_current_type = 'Hired'
       AND strftime(c.date_hired, '%Y-%m') = p.month) AS hires,
    (SELECT count(DISTINCT CAST(e.date_created AS DATE)) FROM m_event e WHERE e.who_event_created_for = p.user_id
       AND NOT e.is_event_duplicated AND isodow(e.date_created) < 6 AND strftime(e.date_created, '%Y-%m') = p.month)
      AS active_days,
    (SELECT count(*) FROM generate_series(first, last_day(first), INTERVAL 1 DAY) d(day) WHERE isodow(day) < 6) AS workdays
  FROM per p)
SELECT user_id, name, month, CAST(submissions AS INTEGER) AS submissions, CAST(screens AS INTEGER) AS screens,
  CAST(hires AS INTEGER) AS hires, CAST(active_days AS INTEGER) AS active_days, CAST(workdays AS INTEGER) AS workdays,
  floor((2000 * active_days + workdays) / (2 * workdays)) / 10 AS utilisation
FROM counted WHERE submissions + screens + hires + active_days > 0""".lstrip())
# ---- data quality
TALENT_LOCATIONS_SQL = _with(f"""
, parts AS (
  SELECT _id, list_filter(list_transform(string_split(location_address, ','), lambda p: {_TRIM.format(c='p')}),
                          lambda p: p <> '') AS p FROM tal_snap),
longer AS (SELECT lower(p[1]) AS city, lower(p[-1]) AS country, p[-1] AS spelling FROM parts WHERE len(p) > 1),
best AS (
  SELECT city, spelling FROM (
    SELECT city, country, min(spelling) AS spelling, row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, country)
      AS rn FROM longer GROUP BY city, country) WHERE rn = 1)
SELECT _id AS talent_id,
  CASE WHEN len(p) > 1 OR lower(p[1]) NOT IN (SELECT country FROM longer) THEN p[1] END AS location_city,
  CASE WHEN len(p) > 1 OR lower(p[1]) IN (SELECT country FROM longer) THEN p[-1]
       ELSE (SELECT spelling FROM best WHERE city = lower(p[1])) END AS location_country
FROM parts""".lstrip())
_REFERENCES = """job.Company company|job.HiringManager hiring_manager|job.recruiter_responsible staff|job_goal.Job job
talent_email.talent talent|candidate.Job job|candidate.Talent talent|candidate.sourcer staff|candidate.Stage lookup.stages
hiring_event.Candidate candidate|hiring_event.talent talent|hiring_event.job job|hiring_event.event_type lookup.EventType
hiring_event.duxsoupMessage outreach_message|hiring_event.Nylas_email outreach_message|screen_note.candidate candidate
screen_note.recruiter staff""".replace("\n", "|").split("|")


def _reference_counts(reference: str) -> str:
    column, target = reference.split()
    table, column = column.split(".")
    source, _, kind = target.partition(".")
    known = f"SELECT _id FROM {source}" + (f" WHERE kind = '{kind}'" if kind else "")
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, '{source}' AS target, count(*) AS rows,
  count(CASE WHEN coalesce({column}, '') = '' THEN 1 END) AS blank,
  count(CASE WHEN {column} <> '' AND {column} IN ({known}) THEN 1 END) AS found,
  count(CASE WHEN {column} <> '' AND {column} NOT IN ({known}) THEN 1 END) AS dangling,
  count(DISTINCT CASE WHEN {column} <> '' AND {column} NOT IN ({known}) THEN {column} END) AS missing_ids
FROM (SELECT DISTINCT * FROM {table})"""


BROKEN_REFERENCES_SQL = " UNION ALL ".join(map(_reference_counts, _REFERENCES))

PURGE_INACTIVE_PEOPLE_SQL = f"""
WITH RECURSIVE {MODEL_CTES},
people AS MATERIALIZED (SELECT talent_id, linkedin_link, LinkedinMainID, main_email FROM m_talent),
linked AS MATERIALIZED (
  SELECT a.talent_id AS a, b.talent_id AS b FROM people a JOIN people b ON a.linkedin_link = b.linkedin_link AND a.linkedin_link <> ''
  UNION SELECT a.talent_id, b.talent_id FROM people a JOIN people b USING (LinkedinMainID) WHERE LinkedinMainID <> ''
  UNION SELECT a.talent_id, b.talent_id FROM people a JOIN people b USING (main_email) WHERE main_email <> ''),
reached AS (SELECT talent_id AS a, talent_id AS b FROM people
            UNION SELECT r.a, l.b FROM reached r JOIN linked l ON l.a = r.b),
person AS MATERIALIZED (SELECT a AS talent_id, min(b) AS person_id FROM reached GROUP BY a),
application AS MATERIALIZED (
  SELECT DISTINCT c._id AS candidate_id, person_id FROM candidate c JOIN person ON talent_id = c.Talent AND c.Talent <> ''),
owned AS (
  SELECT person_id, t.Created_Date AS c, t.Modified_Date AS m FROM talent t JOIN person ON talent_id = t._id
  UNION ALL SELECT person_id, e.Created_Date, e.Modified_Date FROM talent_email e JOIN person ON talent_id = e.talent AND e.talent <> ''
  UNION ALL SELECT person_id, c.Created_Date, c.Modified_Date FROM candidate c JOIN person ON talent_id = c.Talent AND c.Talent <> ''
  UNION ALL SELECT person_id, e.Created_Date, e.Modified_Date FROM hiring_event e JOIN person ON talent_id = e.talent AND e.talent <> ''
  UNION ALL SELECT person_id, e.Created_Date, e.Modified_Date FROM hiring_event e JOIN application ON candidate_id = e.Candidate AND e.Candidate <> ''
  UNION ALL SELECT person_id, s.Created_Date, s.Modified_Date FROM screen_note s JOIN application ON candidate_id = s.candidate AND s.candidate <> ''),
idle AS MATERIALIZED (
  SELECT person_id FROM owned GROUP BY person_id
  HAVING greatest(max(try_cast(c AS TIMESTAMPTZ)), max(try_cast(m AS TIMESTAMPTZ))) < TIMESTAMPTZ '2024-07-15 00:00:00+00'),
idle_talent AS MATERIALIZED (SELECT talent_id FROM person SEMI JOIN idle USING (person_id)),
idle_application AS MATERIALIZED (SELECT candidate_id FROM application SEMI JOIN idle USING (person_id)),
judged AS MATERIALIZED (
  SELECT duxsoupMessage, Nylas_email, coalesce(talent <> '' AND talent IN (FROM idle_talent), false)
    OR coalesce(Candidate <> '' AND Candidate IN (FROM idle_application), false) AS gone FROM hiring_event),
named AS MATERIALIZED (
  SELECT id, bool_and(gone) AS gone FROM (SELECT duxsoupMessage AS id, gone FROM judged UNION ALL SELECT Nylas_email, gone FROM judged)
  WHERE id <> '' GROUP BY id),
marked AS (
  SELECT 'talent' AS table_name, _id IN (FROM idle_talent) AS gone FROM talent
  UNION ALL SELECT 'talent_email', talent <> '' AND talent IN (FROM idle_talent) FROM talent_email
  UNION ALL SELECT 'candidate', Talent <> '' AND Talent IN (FROM idle_talent) FROM candidate
  UNION ALL SELECT 'hiring_event', gone FROM judged
  UNION ALL SELECT 'screen_note', candidate <> '' AND candidate IN (FROM idle_application) FROM screen_note
  UNION ALL SELECT 'outreach_message', _id IN (SELECT id FROM named WHERE gone) FROM outreach_message)
SELECT table_name, count(*) AS before, count_if(gone) AS removed, count(*) - count_if(gone) AS kept
FROM marked GROUP BY table_name"""


STATEMENTS = {
    "candidate_snapshot": CANDIDATE_SNAPSHOT_SQL,
    "talent_snapshot": TALENT_SNAPSHOT_SQL,
    "flag_event_duplicates": FLAG_EVENT_DUPLICATES_SQL,
    "drop_deleted_events": DROP_DELETED_EVENTS_SQL,
    "resolve_event_keys": RESOLVE_EVENT_KEYS_SQL,
    "first_touch": FIRST_TOUCH_SQL,
    "attach_message_version": ATTACH_MESSAGE_VERSION_SQL,
    "flag_engagement": FLAG_ENGAGEMENT_SQL,
    "current_roles": CURRENT_ROLES_SQL,
    "assign_ats_id": ASSIGN_ATS_ID_SQL,
    "normalize_profile_url": NORMALIZE_PROFILE_URL_SQL,
    "flag_talent_duplicates": FLAG_TALENT_DUPLICATES_SQL,
    "flag_email_duplicates": FLAG_EMAIL_DUPLICATES_SQL,
    "flag_candidate_duplicates": FLAG_CANDIDATE_DUPLICATES_SQL,
    "flag_ai_candidates": FLAG_AI_CANDIDATES_SQL,
    "rank_stage": RANK_STAGE_SQL,
    "stage_dates": STAGE_DATES_SQL,
    "actual_screen_dates": ACTUAL_SCREEN_DATES_SQL,
    "profile_view_dates": PROFILE_VIEW_DATES_SQL,
    "automation_counts": AUTOMATION_COUNTS_SQL,
    "build_job": BUILD_JOB_SQL,
    "build_user": BUILD_USER_SQL,
    "build_client": BUILD_CLIENT_SQL,
    "build_job_goal": BUILD_JOB_GOAL_SQL,
    "build_talent": BUILD_TALENT_SQL,
    "build_email": BUILD_EMAIL_SQL,
    "build_event": BUILD_EVENT_SQL,
    "build_candidate": BUILD_CANDIDATE_SQL,
    "build_candidate_stage": BUILD_CANDIDATE_STAGE_SQL,
    "build_screen": BUILD_SCREEN_SQL,
    "dataset_summary": DATASET_SUMMARY_SQL,
    "mart_candidates": MART_CANDIDATES_SQL,
    "mart_jobs": MART_JOBS_SQL,
    "mart_recent_jobs": MART_RECENT_JOBS_SQL,
    "mart_events_detail": MART_EVENTS_DETAIL_SQL,
    "mart_events_recent": MART_EVENTS_RECENT_SQL,
    "mart_clients": MART_CLIENTS_SQL,
    "mart_screens": MART_SCREENS_SQL,
    "mart_users": MART_USERS_SQL,
    "mart_job_goals": MART_JOB_GOALS_SQL,
    "events_monthly": EVENTS_MONTHLY_SQL,
    "month_options": MONTH_OPTIONS_SQL,
    "recruiter_options": RECRUITER_OPTIONS_SQL,
    "client_options": CLIENT_OPTIONS_SQL,
    "overview_kpis": OVERVIEW_KPIS_SQL,
    "funnel": FUNNEL_SQL,
    "hiring_trend": HIRING_TREND_SQL,
    "recruiter_activity": RECRUITER_ACTIVITY_SQL,
    "avg_time_to_hire": AVG_TIME_TO_HIRE_SQL,
    "open_job_stages": OPEN_JOB_STAGES_SQL,
    "job_detail": JOB_DETAIL_SQL,
    "job_health": JOB_HEALTH_SQL,
    "recruiter_performance": RECRUITER_PERFORMANCE_SQL,
    "top_recruiters": TOP_RECRUITERS_SQL,
    "client_delivery": CLIENT_DELIVERY_SQL,
    "client_hiring_velocity": CLIENT_HIRING_VELOCITY_SQL,
    "top_clients": TOP_CLIENTS_SQL,
    "client_goals": CLIENT_GOALS_SQL,
    "client_fill_rate": CLIENT_FILL_RATE_SQL,
    "filter_period": FILTER_PERIOD_SQL,
    "time_to_hire_monthly": TIME_TO_HIRE_MONTHLY_SQL,
    "stage_durations": STAGE_DURATIONS_SQL,
    "time_to_hire_kpis": TIME_TO_HIRE_KPIS_SQL,
    "events_by_month": EVENTS_BY_MONTH_SQL,
    "publish_parquet_marts": PUBLISH_PARQUET_MARTS_SQL,
    "publish_json_marts": PUBLISH_JSON_MARTS_SQL,
    "build_models": BUILD_MODELS_SQL,
    "stage_conversion": STAGE_CONVERSION_SQL,
    "conversion_trend": CONVERSION_TREND_SQL,
    "outreach_performance": OUTREACH_PERFORMANCE_SQL,
    "hiring_manager_decisions": HIRING_MANAGER_DECISIONS_SQL,
    "month_labels": MONTH_LABELS_SQL,
    "lost_reasons": LOST_REASONS_SQL,
    "source_effectiveness": SOURCE_EFFECTIVENESS_SQL,
    "recent_jobs_per_job": RECENT_JOBS_PER_JOB_SQL,
    "client_fill_rate_goals_once": CLIENT_FILL_RATE_GOALS_ONCE_SQL,
    "hire_survival": HIRE_SURVIVAL_SQL,
    "recruiter_trend": RECRUITER_TREND_SQL,
    "talent_locations": TALENT_LOCATIONS_SQL,
    "broken_references": BROKEN_REFERENCES_SQL,
    "purge_inactive_people": PURGE_INACTIVE_PEOPLE_SQL,
}
