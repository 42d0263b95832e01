"""Shared copies of the registers hold pseudonyms instead of names, and are otherwise unchanged."""

import hashlib
import hmac

import pytest
from builders import frame

from riskloom import runs
from riskloom.jobs.sharing import derived_key
from riskloom.sources.registers import MissingColumnError
from riskloom.sources.schemas import REGISTER_NAMES


def test_shared_copy(spark, tmp_path):
    # Made-up people.
    test = {"test_id": 7, "control_id": "C1", "tester": "Bo Li", "test_notes": "asked Ann Ray"}
    rows = {
        "applications": [{"application_id": "A1", "business_owner": "Ann Ray", "technology_owner": " Ann Ray\t"}, {"application_id": "A2", "business_owner": "ann ray"}],
        "risks": [{"risk_id": "R1", "risk_owner": " \t "}, {"risk_id": "R2", "risk_owner": "Zoë"}],
        "control_tests": [test, test],
        "issues_actions": [{"action_id": "I1", "action_owner": "Ann Ray", "action_title": "Patch"}, {"action_id": "I2", "action_owner": ""}],
    }
    source = str(tmp_path / "registers")
    for table in REGISTER_NAMES:
        frame(spark, table, rows.get(table, [])).selectExpr("*", "'own' AS extra").write.parquet(f"{source}/{table}.parquet")

    def shared(secret, out):
        found = runs.shareable_registers(spark, source, secret, str(tmp_path / out)).collect()
        names = {(r.table_name, r.column_name, r.record_id): r.pseudonym for r in found}
        assert len(names) == len(found)
        return names

    def expected(name):
        return hmac.new(derived_key("one"), name.encode(), hashlib.sha256).hexdigest()

    first = shared("one", "first")
    ann = expected("Ann Ray")
    assert first == {
        ("applications", "business_owner", "A1"): ann, ("applications", "technology_owner", "A1"): ann,
        ("applications", "business_owner", "A2"): expected("ann ray"), ("applications", "technology_owner", "A2"): None,
        ("risks", "risk_owner", "R1"): " \t ", ("risks", "risk_owner", "R2"): expected("Zoë"),
        ("control_tests", "tester", "7"): expected("Bo Li"),
        ("issues_actions", "action_owner", "I1"): ann, ("issues_actions", "action_owner", "I2"): "",
    }
    assert shared("one", "again") == first
    assert not set(shared("two", "other").values()) & {v for v in first.values() if v and v.strip()}

    tests = spark.read.parquet(str(tmp_path / "first/control_tests.parquet")).collect()
    assert [(t.test_id, t.control_id, t.test_notes, t.extra) for t in tests] == [(7, "C1", None, "own")] * 2
    for table in REGISTER_NAMES:
        copy, original = spark.read.parquet(str(tmp_path / f"first/{table}.parquet")), spark.read.parquet(f"{source}/{table}.parquet")
        assert copy.dtypes == original.dtypes
        kept = [c for c in copy.columns if not c.endswith(("owner", "tester", "notes"))]
        assert copy.select(kept).exceptAll(original.select(kept)).isEmpty() and copy.count() == original.count()


def test_refusals(spark, tmp_path):
    with pytest.raises(ValueError):
        runs.shareable_registers(spark, str(tmp_path), "")
    for table in REGISTER_NAMES:
        frame(spark, table, []).drop("risk_owner").write.parquet(str(tmp_path / f"{table}.parquet"))
    with pytest.raises(MissingColumnError):
        runs.shareable_registers(spark, str(tmp_path), "one", str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
