"""Registers are kept exactly, set aside or refused; never changed on the way in."""

import pytest

from riskloom.sources.intake import intake_register
from riskloom.sources.registers import MissingColumnError, load_registers, read_register
from riskloom.sources.schemas import REGISTER_SCHEMAS

CONTROLS = "control_id,risk_id,control_name,control_type,frequency,control_owner,control_status,key_control\n"


def test_csv_quotes_and_widths(spark, tmp_path):
    good = 'C1,R1,"Review ""admin"" access, monthly",Detective,Monthly,Ann,Active,Y\n'
    (tmp_path / "controls.csv").write_text(CONTROLS + good)
    row = read_register(spark, str(tmp_path), "controls", "csv").collect()[0]
    assert (row.control_name, row.key_control) == ('Review "admin" access, monthly', "Y")

    (tmp_path / "controls.csv").write_text(CONTROLS + good + "C2,R1,Too,wide,Monthly,Ann,Active,Y,extra\n")
    with pytest.raises(Exception, match="malformed line"):
        read_register(spark, str(tmp_path), "controls", "csv").collect()
    counts = intake_register(spark, str(tmp_path), "controls", str(tmp_path / "out"), "csv").first()
    assert (counts.rows_read, counts.rows_written, counts.rows_quarantined) == (2, 1, 1)
    assert "extra" in spark.read.parquet(str(tmp_path / "out/quarantine/controls")).first().raw_row


def test_fractions_and_missing_columns(spark, tmp_path):
    types = {f.name: f.dataType.simpleString() for f in REGISTER_SCHEMAS["risks"].fields} | {"residual_score": "double"}
    schema = ", ".join(f"{name} {kind}" for name, kind in types.items())
    rows = [tuple("R1" if n == "risk_id" else score if n == "residual_score" else None for n in types) for score in (9.0, 9.7)]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "risks.parquet"))
    with pytest.raises(Exception, match="not a whole number"):
        read_register(spark, str(tmp_path), "risks").collect()
    counts = intake_register(spark, str(tmp_path), "risks", str(tmp_path / "out")).first()
    assert (counts.rows_written, counts.rows_quarantined) == (1, 1)
    spark.createDataFrame(rows, schema).drop("risk_status").write.parquet(str(tmp_path / "less/risks.parquet"))
    with pytest.raises(MissingColumnError):
        read_register(spark, str(tmp_path / "less"), "risks")


def test_registers_are_read_on_first_use(spark, tmp_path):
    def delivered(names):
        rows = spark.createDataFrame([("R1",)], "risk_id string").selectExpr(*(f"CAST({'risk_id' if n == 'risk_id' else 'NULL'} AS {t}) AS {n}" for n, t in names))
        rows.write.mode("overwrite").parquet(str(tmp_path / "risks.parquet"))

    columns = [(f.name, f.dataType.simpleString()) for f in REGISTER_SCHEMAS["risks"].fields]
    delivered(columns)
    found = load_registers(spark, str(tmp_path))  # no other register is there
    assert found.risks is found.risks and found.risks.first().risk_id == "R1"
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        found.controls
    # A later delivery is looked at anew.
    delivered(columns[:-1])
    with pytest.raises(MissingColumnError):
        load_registers(spark, str(tmp_path)).risks
