"""One nested document per open high residual risk, with its controls and open actions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom import policy as P
from riskloom.functions.columns import date_lit, is_open
from riskloom.plans.controls import score_controls, summary_of
from riskloom.plans.risks import high_residual_risks, risk_base
from riskloom.sources.registers import Registers


def risk_dossiers(r: Registers, as_of: dt.date = P.DEFAULT_AS_OF) -> DataFrame:
    """Each open high residual risk once, with ``controls`` and ``open_actions`` ordered by id.

    A risk without any has an empty list.  A document holds all of its risk's controls and actions, so it
    grows with them; tests are summed per control before.
    """
    risks = high_residual_risks(risk_base(r.risks, r.applications, as_of)).select(
        "risk_id", "risk_title", "business_unit", "application_name", "risk_owner", "residual_score").distinct()
    wanted = risks.select("risk_id")
    controls = score_controls(r.controls.join(wanted, "risk_id", "left_semi"), summary_of(r)).groupBy("risk_id").agg(
        F.sort_array(F.collect_set(F.struct("control_id", "control_name", "key_control", "control_effectiveness", "latest_test_date"))).alias("controls"))
    overdue = F.coalesce(F.col("due_date") < date_lit(as_of), F.lit(False)).alias("overdue")
    actions = (r.issues_actions.filter((F.col("source_type") == P.SOURCE_RISK) & is_open("status", P.CLOSED))
               .withColumnRenamed("linked_record_id", "risk_id").join(wanted, "risk_id", "left_semi").groupBy("risk_id").agg(
        F.sort_array(F.collect_set(F.struct("action_id", "action_title", "action_owner", "severity", "due_date", overdue))).alias("open_actions")))
    joined = risks.join(controls, "risk_id", "left").join(actions, "risk_id", "left")
    return joined.select(*risks.columns, *[F.coalesce(F.col(c), F.array().cast(joined.schema[c].dataType)).alias(c)
                                           for c in ("controls", "open_actions")])


def write_dossiers(dossiers: DataFrame, folder: str) -> DataFrame:
    """Write the documents as JSON, one a line with empty fields kept, and return what was written."""
    dossiers.write.option("ignoreNullFields", False).json(folder)
    return dossiers.sparkSession.read.schema(dossiers.schema).json(folder)
