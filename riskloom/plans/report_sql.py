"""Some of the reports stated as plain SQL over the six registers (DuckDB dialect).

These are independent statements of what the reports return, written
straight from the reporting rules with none of the Spark code's structure.
The test suite runs them in DuckDB over the same files and compares results
with the Spark reports.  ``{as_of}`` marks the reporting date; ``render``
fills it in.
"""

from __future__ import annotations

import datetime as dt


def render(sql: str, as_of: dt.date | str = "2026-06-01", **dates: dt.date | str) -> str:
    out = sql.replace("{as_of}", str(as_of))
    for name, value in dates.items():
        out = out.replace("{" + name + "}", str(value))
    return out


def _rating(c: str) -> str:
    return (f"CASE WHEN {c} >= 20 THEN 'Critical' WHEN {c} >= 15 THEN 'High' "
            f"WHEN {c} >= 8 THEN 'Medium' ELSE 'Low' END")


def _half_up_2dp(num: str, den: str, scale: int = 1) -> str:
    return (f"CASE WHEN {den} > 0 THEN CAST(floor(({200 * scale}.0 * ({num}) + ({den})) / (2.0 * ({den}))) "
            f"/ 100.0 AS DECIMAL(5,2)) END")


INCIDENT_ENRICHMENT_SQL = """
SELECT i.incident_id, i.application_id, i.severity, i.sla_breached, i.opened_at,
       a.application_name, a.business_unit, a.criticality
FROM incidents i LEFT JOIN applications a ON i.application_id = a.application_id"""


# ---------------------------------------------------------------- data quality

SCORE_CONSISTENCY_CHECKS_SQL = """
SELECT * FROM (
  SELECT 'residual above inherent' AS rule,
         CAST(count(*) FILTER (WHERE residual_score > inherent_score) AS BIGINT) AS violations FROM risks
  UNION ALL SELECT 'score out of range', CAST(count(*) FILTER (WHERE inherent_score NOT BETWEEN 1 AND 25
         OR residual_score NOT BETWEEN 1 AND 25) AS BIGINT) FROM risks
  UNION ALL SELECT 'missing score', CAST(count(*) FILTER (WHERE inherent_score IS NULL
         OR residual_score IS NULL) AS BIGINT) FROM risks
  UNION ALL SELECT 'target before identified', CAST(count(*) FILTER (
         WHERE target_treatment_date < identified_date) AS BIGINT) FROM risks
  UNION ALL SELECT 'identified after as_of', CAST(count(*) FILTER (
         WHERE identified_date > DATE '{as_of}') AS BIGINT) FROM risks)"""

ACTION_STATUS_MISMATCH_SQL = """
SELECT action_id, status, due_date, action_owner,
       CASE WHEN status = 'Overdue' THEN 'labelled overdue, not past due'
            ELSE 'past due, not labelled overdue' END AS mismatch
FROM issues_actions
WHERE (status = 'Overdue' AND (due_date IS NULL OR due_date >= DATE '{as_of}'))
   OR (status IN ('Open', 'In progress') AND due_date < DATE '{as_of}')"""


def _profile_sql(table: str, cols: list[str]) -> str:
    parts = []
    for c in cols:
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, "
            f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
            f"CAST(count(*) FILTER (WHERE {c} = '') AS BIGINT) AS empty_count, "
            f"CAST(count(*) FILTER (WHERE {c} <> '' AND ltrim({c}, ' ') = '') AS BIGINT) AS space_count "
            f"FROM {table}")
    return "\nUNION ALL ".join(parts)


_TEXT_COLUMNS = {
    "applications": ["application_id", "application_name", "business_unit", "criticality", "business_owner",
                     "technology_owner", "hosting_model", "data_sensitivity", "tier"],
    "risks": ["risk_id", "application_id", "risk_category", "risk_title", "risk_owner", "risk_status"],
    "controls": ["control_id", "risk_id", "control_name", "control_type", "frequency", "control_owner",
                 "control_status", "key_control"],
    "control_tests": ["control_id", "test_result", "tester", "test_notes"],
    "incidents": ["incident_id", "application_id", "severity"],
    "issues_actions": ["action_id", "source_type", "linked_record_id", "action_title", "action_owner",
                       "status", "severity"],
}

BLANK_VALUE_PROFILE_SQL = ("SELECT *, CAST(null_count + empty_count + space_count AS BIGINT) AS blank_count FROM (\n"
                           + "\nUNION ALL ".join(_profile_sql(t, c) for t, c in _TEXT_COLUMNS.items()) + ")")

_KEYS = {"applications": "application_id", "risks": "risk_id", "controls": "control_id",
         "control_tests": "test_id", "incidents": "incident_id", "issues_actions": "action_id"}

DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS key_column,
       CAST((SELECT count(*) FROM {t}) AS BIGINT) AS total_rows,
       CAST((SELECT count(DISTINCT {k}) FROM {t}) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM (SELECT {k} FROM {t} GROUP BY {k} HAVING count(*) > 1)) AS BIGINT)
         AS repeated_keys,
       CAST((SELECT count(*) FROM {t}) - (SELECT count(DISTINCT {k}) FROM {t}) AS BIGINT) AS surplus_rows,
       CAST((SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {t}) GROUP BY {k}
             HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys"""
    for t, k in _KEYS.items())


def _link_sql(name: str, child: str, ref: str, target: str, key: str, where: str = "TRUE") -> str:
    return f"""SELECT '{name}' AS link_name, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE {ref} IS NULL) AS BIGINT) AS null_refs,
       CAST(count(*) FILTER (WHERE {ref} IS NOT NULL
            AND {ref} NOT IN (SELECT {key} FROM {target} WHERE {key} IS NOT NULL)) AS BIGINT) AS dangling_refs
FROM {child} WHERE {where}"""


REFERENTIAL_INTEGRITY_CHECKS_SQL = "\nUNION ALL\n".join([
    _link_sql("risks.application_id", "risks", "application_id", "applications", "application_id"),
    _link_sql("controls.risk_id", "controls", "risk_id", "risks", "risk_id"),
    _link_sql("control_tests.control_id", "control_tests", "control_id", "controls", "control_id"),
    _link_sql("incidents.application_id", "incidents", "application_id", "applications", "application_id"),
    _link_sql("issues_actions Risk", "issues_actions", "linked_record_id", "risks", "risk_id",
              "source_type = 'Risk'"),
    _link_sql("issues_actions Control Test", "issues_actions", "linked_record_id", "control_tests",
              "CAST(test_id AS VARCHAR)", "source_type = 'Control Test'"),
    _link_sql("issues_actions Incident PIR", "issues_actions", "linked_record_id", "incidents", "incident_id",
              "source_type = 'Incident PIR'"),
])

ORPHAN_LINK_REPORT_SQL = """
WITH flagged AS (
  SELECT a.source_type, a.linked_record_id,
         CASE WHEN a.source_type = 'Risk' THEN a.linked_record_id IN (SELECT risk_id FROM risks)
              WHEN a.source_type = 'Control Test'
                THEN a.linked_record_id IN (SELECT CAST(test_id AS VARCHAR) FROM control_tests)
              WHEN a.source_type = 'Incident PIR' THEN a.linked_record_id IN (SELECT incident_id FROM incidents)
              ELSE FALSE END AS hit
  FROM issues_actions a)
SELECT source_type, CAST(count(*) AS BIGINT) AS actions,
       CAST(count(*) FILTER (WHERE linked_record_id IS NULL) AS BIGINT) AS null_links,
       CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS linked,
       CAST(count(*) - count(*) FILTER (WHERE linked_record_id IS NULL) - count(*) FILTER (WHERE hit) AS BIGINT)
         AS unlinked
FROM flagged GROUP BY source_type"""

# ---------------------------------------------------------------- drill-downs and variants


RATING_MATRIX_SQL = f"""
SELECT {_rating('inherent_score')} AS inherent_rating, {_rating('residual_score')} AS residual_rating,
       CAST(count(*) AS BIGINT) AS open_risks
FROM risks WHERE risk_status <> 'Closed' GROUP BY 1, 2"""


MONTHLY_TEST_RESULTS_SQL = """
SELECT CAST(date_trunc('month', test_date) AS DATE) AS test_month, CAST(count(*) AS BIGINT) AS tests,
       CAST(count(*) FILTER (WHERE test_result = 'Pass') AS BIGINT) AS passed,
       CAST(count(*) FILTER (WHERE test_result = 'Fail') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE test_result = 'Partial') AS BIGINT) AS partial,
       CAST(count(*) - count(*) FILTER (WHERE test_result IN ('Pass', 'Fail', 'Partial')) AS BIGINT)
         AS other_results,
       CAST(count(DISTINCT control_id) AS BIGINT) AS distinct_controls,
       """ + _half_up_2dp("count(*) FILTER (WHERE test_result = 'Pass')", "count(*)", 100) + """ AS pass_rate_pct
FROM control_tests GROUP BY 1"""

CONTROL_EFFECTIVENESS_BY_QUARTER_SQL = """
WITH q AS (
  SELECT control_id, CAST(date_trunc('quarter', test_date) AS DATE) AS quarter_start,
         CAST(count(*) AS BIGINT) AS total_tests,
         CAST(count(*) FILTER (WHERE test_result = 'Pass') AS BIGINT) AS passed_tests,
         CAST(count(*) FILTER (WHERE test_result = 'Fail') AS BIGINT) AS failed_tests,
         CAST(count(*) FILTER (WHERE test_result = 'Partial') AS BIGINT) AS partial_tests
  FROM control_tests GROUP BY 1, 2),
r AS (SELECT *, """ + _half_up_2dp("passed_tests", "total_tests", 100) + """ AS pass_rate_pct FROM q)
SELECT *, CASE WHEN failed_tests >= 2 THEN 'Ineffective'
               WHEN failed_tests = 1 OR partial_tests >= 2 THEN 'Needs Attention'
               WHEN pass_rate_pct >= 90 THEN 'Effective' ELSE 'Needs Attention' END AS control_effectiveness
FROM r"""


REMEDIATION_BY_DUE_MONTH_SQL = """
SELECT CAST(date_trunc('month', due_date) AS DATE) AS due_month, CAST(count(*) AS BIGINT) AS actions,
       CAST(count(*) FILTER (WHERE status = 'Closed') AS BIGINT) AS closed,
       CAST(count(*) FILTER (WHERE status <> 'Closed') AS BIGINT) AS open,
       CAST(count(*) FILTER (WHERE status <> 'Closed' AND due_date < DATE '{as_of}') AS BIGINT) AS overdue,
       """ + _half_up_2dp("count(*) FILTER (WHERE status = 'Closed')", "count(*)", 100) + """ AS closed_pct
FROM issues_actions GROUP BY 1"""
