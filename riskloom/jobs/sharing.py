"""Copies of the registers that can be shared: people's names are replaced by pseudonyms.

A pseudonym is a keyed digest (HMAC-SHA-256) of the name, so the same person has the same one in every
register and every later copy made with the same secret, and no table of names has to be kept.  Who lacks
the secret can't test guessed names.  Spark's query plans hold the key derived from the secret: keep
event logs of this job as private as the secret itself.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.registers import read_raw, register_path, require_columns
from riskloom.sources.schemas import REGISTER_NAMES, key_column

#: Columns that name a person.
PERSON_COLUMNS = {
    "applications": ["business_owner", "technology_owner"],
    "risks": ["risk_owner"],
    "controls": ["control_owner"],
    "control_tests": ["tester"],
    "issues_actions": ["action_owner"],
}
#: Free text, which can name people anywhere.
FREE_TEXT = {"control_tests": ["test_notes"]}
BLOCK_BYTES = 64
KEY_ROUNDS = 200_000


def derived_key(secret: str) -> bytes:
    """A key of one digest block.  Deriving it is slow on purpose, so that short secrets are costly to guess."""
    if not secret:
        raise ValueError("pseudonyms need a secret")
    return hashlib.pbkdf2_hmac("sha256", secret.encode(), b"register pseudonyms", KEY_ROUNDS, BLOCK_BYTES)


def pseudonym(name: Column, key: bytes) -> Column:
    """The pseudonym of a name without its outer spaces and tabs; a missing name stays as it is."""
    inner, outer = (F.unhex(F.lit(bytes(b ^ pad for b in key).hex())) for pad in (0x36, 0x5C))
    person = F.trim(name, F.lit(" \t"))
    digest = F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(person, "UTF-8")), 256))), 256)
    return F.when(person != "", digest).otherwise(name)


def share_registers(spark: SparkSession, in_dir: str, out_dir: str, secret: str) -> DataFrame:
    """Write a copy of all six registers to ``out_dir`` with pseudonyms for names and without free text.

    Other columns and repeated rows are copied unchanged, so look through columns of your own before
    sharing them.  ``out_dir`` must not hold registers yet.  Returns the pseudonyms in the copy, one row for
    each distinct record and column: table_name, column_name, record_id, pseudonym.
    """
    key = derived_key(secret)
    registers = {table: read_raw(spark, register_path(in_dir, table)) for table in REGISTER_NAMES}
    for table, rows in registers.items():  # before anything is written
        require_columns(rows, table)
    found = None
    for table, rows in registers.items():
        people = PERSON_COLUMNS.get(table, [])
        changed = {c: pseudonym(F.col(c), key) for c in people}
        changed |= {c: F.lit(None).cast("string") for c in FREE_TEXT.get(table, [])}
        stored = register_path(out_dir, table)
        (rows.withColumns(changed) if changed else rows).write.parquet(stored)
        if people:
            named = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("pseudonym")) for c in people]))
            part = spark.read.parquet(stored).select(F.col(key_column(table)).cast("string").alias("record_id"), named.alias("named"))
            part = part.select(F.lit(table).alias("table_name"), "named.column_name", "record_id", "named.pseudonym").distinct()
            found = part if found is None else found.unionByName(part)
    return found
