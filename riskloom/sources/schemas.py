"""Declared schemas of the six registers.

Reports read registers by column name with these types; nothing is inferred.
The first column of each register is its key.  Every column is nullable
because keys are not enforced by the source systems.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DateType(), T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


APPLICATIONS = _schema(
    ("application_id", S), ("application_name", S), ("business_unit", S), ("criticality", S),
    ("business_owner", S), ("technology_owner", S), ("hosting_model", S),
    ("data_sensitivity", S), ("tier", S),
)

RISKS = _schema(
    ("risk_id", S), ("application_id", S), ("risk_category", S), ("risk_title", S),
    ("risk_owner", S), ("inherent_likelihood", I), ("inherent_impact", I),
    ("inherent_score", I), ("residual_score", I), ("risk_status", S),
    ("identified_date", D), ("target_treatment_date", D),
)

CONTROLS = _schema(
    ("control_id", S), ("risk_id", S), ("control_name", S), ("control_type", S),
    ("frequency", S), ("control_owner", S), ("control_status", S), ("key_control", S),
)

CONTROL_TESTS = _schema(
    ("test_id", L), ("control_id", S), ("test_result", S), ("failed_samples", I),
    ("test_date", D), ("tester", S), ("test_notes", S), ("loaded_at", TS),
)

INCIDENTS = _schema(
    ("incident_id", S), ("application_id", S), ("severity", S), ("sla_breached", I),
    ("opened_at", TS),
)

ISSUES_ACTIONS = _schema(
    ("action_id", S), ("source_type", S), ("linked_record_id", S), ("action_title", S),
    ("action_owner", S), ("due_date", D), ("status", S), ("severity", S),
)

REGISTER_SCHEMAS: dict[str, T.StructType] = {
    "applications": APPLICATIONS,
    "risks": RISKS,
    "controls": CONTROLS,
    "control_tests": CONTROL_TESTS,
    "incidents": INCIDENTS,
    "issues_actions": ISSUES_ACTIONS,
}

REGISTER_NAMES = tuple(REGISTER_SCHEMAS)

#: Logs that tell how records of a register came to their current state.
CHANGE_LOG_SCHEMAS: dict[str, T.StructType] = {
    "action_changes": _schema(("change_id", L), ("action_id", S), ("changed_at", TS), ("status", S), ("due_date", D)),
    "incident_changes": _schema(("change_id", L), ("incident_id", S), ("changed_at", TS), ("state", S)),
}

TABLE_SCHEMAS = {**REGISTER_SCHEMAS, **CHANGE_LOG_SCHEMAS}


def key_column(table: str) -> str:
    """The register's key: its first column."""
    return REGISTER_SCHEMAS[table].fields[0].name


def text_columns(table: str) -> list[str]:
    """Names of the register's string columns, in declared order."""
    return [f.name for f in REGISTER_SCHEMAS[table].fields if isinstance(f.dataType, T.StringType)]
