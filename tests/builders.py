"""Small registers built in the tests, with the declared schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riskloom.sources.registers import Registers
from riskloom.sources.schemas import REGISTER_SCHEMAS, TABLE_SCHEMAS

AS_OF = dt.date(2026, 6, 1)


def day(offset: int) -> dt.date:
    """A date ``offset`` days after the reporting date (negative is before)."""
    return AS_OF + dt.timedelta(days=offset)


def frame(spark, table: str, rows: list[dict]):
    schema = TABLE_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def registers(spark, **tables: list[dict]) -> Registers:
    return Registers(**{t: frame(spark, t, tables.get(t, [])) for t in REGISTER_SCHEMAS})


def counting_reads(df, column: str):
    """``df`` and an accumulator of how many of its rows have been read, however often, with ``column``."""
    read = df.sparkSession.sparkContext.accumulator(0)

    def seen(value):
        read.add(1)
        return value

    return df.withColumn(column, F.udf(seen, "string").asNondeterministic()(column)), read
