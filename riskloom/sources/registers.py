"""Typed reads of the six registers from Parquet or header CSV.

``load_registers`` opens a register when a report first asks for it.  Each is a
scan followed by a projection onto the declared schema, so Catalyst prunes
unused columns and pushes report filters down into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.sources.schemas import REGISTER_NAMES, TABLE_SCHEMAS


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written there yet, not because it is damaged."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


class MissingColumnError(ValueError):
    """A register lacks a column of its declared schema."""


class Registers:
    """The six registers a reporting run reads, as attributes.

    Registers are given as DataFrames, or come from ``load`` (name to DataFrame) on first use.
    Tables that several reports need can be computed once and shared: ``control_summary`` (test figures per control),
    ``risk_base``, ``control_effectiveness`` and ``traced_actions`` (open actions with their unit and application).
    """

    applications: DataFrame
    risks: DataFrame
    controls: DataFrame
    control_tests: DataFrame
    incidents: DataFrame
    issues_actions: DataFrame

    def __init__(self, load: Callable[[str], DataFrame] | None = None, control_summary: DataFrame | None = None,
                 risk_base: DataFrame | None = None, control_effectiveness: DataFrame | None = None,
                 traced_actions: DataFrame | None = None, **tables: DataFrame):
        missing = set() if load else set(REGISTER_NAMES) - tables.keys()
        if missing or tables.keys() - set(REGISTER_NAMES):
            raise TypeError(f"expected the registers {REGISTER_NAMES}, got {tuple(tables)}")
        self._load = load
        self.control_summary = control_summary
        self.risk_base = risk_base
        self.control_effectiveness = control_effectiveness
        self.traced_actions = traced_actions
        self.__dict__.update(tables)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in REGISTER_NAMES:
            raise AttributeError(name)
        table = self.__dict__[name] = self._load(name)
        return table

    def items(self) -> list[tuple[str, DataFrame]]:
        """The six registers by name (shared tables excluded)."""
        return [(name, getattr(self, name)) for name in REGISTER_NAMES]

    def sharing(self, **tables: DataFrame) -> Registers:
        """The same registers with further shared tables."""
        names = ("control_summary", "risk_base", "control_effectiveness", "traced_actions")
        return Registers(**{name: getattr(self, name) for name in names} | tables, **dict(self.items()))


def register_path(folder: str, table: str, fmt: str = "parquet") -> str:
    suffix = "csv" if fmt == "csv" else "parquet"
    return f"{folder.rstrip('/')}/{table}.{suffix}"


#: Where a CSV read keeps a line that doesn't have the header's number of fields.
MALFORMED = "_malformed"


def read_raw(spark: SparkSession, path: str, fmt: str = "parquet", multi_line: bool = False) -> DataFrame:
    """Read a register without applying its schema (CSV values stay text).

    CSV fields may be quoted, with quotes inside doubled.  A line with too many or too few fields is
    kept whole in the column ``_malformed``.  Set ``multi_line`` if fields hold line breaks; Spark then
    can't split files.
    """
    if fmt == "csv":
        # Values are kept exactly as delivered, without trimming; an empty field, quoted
        # or not, reads as NULL (CSV cannot tell an empty string from a missing value).
        reader = (spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
                  .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                  .option("columnPruning", False).option("columnNameOfCorruptRecord", MALFORMED))
        header = reader.option("inferSchema", False).csv(path).columns
        fields = ", ".join(f"`{name}` STRING" for name in [*header, MALFORMED])
        return reader.option("mode", "PERMISSIVE").schema(fields).csv(path)
    return spark.read.parquet(path)


def require_columns(df: DataFrame, table: str) -> None:
    missing = [f.name for f in TABLE_SCHEMAS[table].fields if f.name not in df.columns]
    if missing:
        raise MissingColumnError(f"register {table!r} lacks required columns {missing}")


def exact_cast(value: Column, source: str, target: T.DataType, strict: bool) -> Column:
    """Cast without changing the value: a fraction doesn't fit a whole-number type."""
    cast = value.cast(target) if strict else value.try_cast(target)
    if isinstance(target, T.IntegralType) and source.startswith(("double", "float", "decimal")):
        refused = F.raise_error(F.concat(F.lit("not a whole number: "), value.cast("string"))) if strict else F.lit(None)
        return F.when(value.isNull() | (value == F.floor(value)), cast).otherwise(refused.cast(target))
    return cast


def conform(df: DataFrame, table: str, strict: bool = True) -> DataFrame:
    """Project ``df`` onto the declared schema of ``table``.

    Extra columns are dropped.  With ``strict`` a value that does not fit its
    type fails the job (ANSI cast); otherwise it becomes NULL (``try_cast``),
    which is what the intake job uses to find unreadable rows.
    """
    require_columns(df, table)
    cols = []
    types = dict(df.dtypes)
    for field in TABLE_SCHEMAS[table].fields:
        c = F.col(field.name)
        if types[field.name] != field.dataType.simpleString():
            c = exact_cast(c, types[field.name], field.dataType, strict)
        cols.append(c.alias(field.name))
    return df.select(*cols)


@lru_cache(1000)
def _schema_of(spark: SparkSession, path: str, changed: int) -> T.StructType:
    return spark.read.parquet(path).schema


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table whose columns are looked up once per session, and again once it has changed."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(place):
        return spark.read.parquet(path)
    return spark.read.schema(_schema_of(spark, path, files.getFileStatus(place).getModificationTime())).parquet(path)


def read_register(spark: SparkSession, folder: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one register or change log from ``folder`` with its declared column names and types.

    A missing column is an error in either format, as is a value that doesn't
    fit its type or a CSV line of the wrong width; the intake job
    (``riskloom.sources.intake``) sets such rows aside instead.
    """
    path = register_path(folder, table, fmt)
    raw = read_raw(spark, path, fmt) if fmt == "csv" else read_stored(spark, path)
    if MALFORMED in raw.columns:
        refused = F.raise_error(F.concat(F.lit(f"malformed line in {table}: "), F.col(MALFORMED)))
        raw = raw.where(F.when(F.col(MALFORMED).isNotNull(), refused.cast("boolean")).otherwise(True))
    return conform(raw, table)


def load_registers(spark: SparkSession, folder: str, fmt: str = "parquet") -> Registers:
    """The six registers stored as ``<folder>/<table>.parquet`` (or ``.csv``), each read on first use."""
    return Registers(lambda table: read_register(spark, folder, table, fmt))
