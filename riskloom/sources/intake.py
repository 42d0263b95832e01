"""Register intake: typed register tables, a quarantine of unusable rows, and counts.

A row is quarantined when its key (first column) is blank or when a value
cannot be read as its declared type.  Every other row is written unchanged,
exact repeats included.  Quarantined rows keep their raw values as JSON,
with the register name and the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import count_where, first_match, is_blank, row_fingerprint
from riskloom.sources.registers import MALFORMED, conform, exact_cast, read_raw, register_path, require_columns
from riskloom.sources.schemas import REGISTER_NAMES, REGISTER_SCHEMAS, key_column


def quarantine_reason(raw: DataFrame, table: str) -> Column:
    """Why a raw row is unusable, or NULL when it can be written."""
    key = key_column(table)
    rules = [(is_blank(F.col(key).cast("string")), F.lit(f"blank {key}"))]
    types = dict(raw.dtypes)
    if MALFORMED in types:
        rules.insert(0, (F.col(MALFORMED).isNotNull(), F.lit("wrong number of fields")))
    for field in REGISTER_SCHEMAS[table].fields:
        if types[field.name] != field.dataType.simpleString():
            raw_value = F.col(field.name)
            unreadable = raw_value.isNotNull() & exact_cast(raw_value, types[field.name], field.dataType, False).isNull()
            rules.append((unreadable, F.lit(f"unreadable {field.name} as {field.dataType.simpleString()}")))
    return first_match(rules, None)


def intake_register(spark: SparkSession, in_dir: str, table: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Load one register, write its typed table and quarantine, and return its counts row."""
    raw = read_raw(spark, register_path(in_dir, table, fmt), fmt)
    require_columns(raw, table)
    declared = [f.name for f in REGISTER_SCHEMAS[table].fields]
    raw = raw.select(*declared, *[c for c in raw.columns if c == MALFORMED])
    flagged = raw.withColumn("_reason", quarantine_reason(raw, table))

    good = conform(flagged.filter(F.col("_reason").isNull()).drop("_reason"), table, strict=False)
    good.write.mode("overwrite").parquet(f"{out_dir}/registers/{table}")
    bad = flagged.filter(F.col("_reason").isNotNull()).select(
        F.lit(table).alias("register"), F.col("_reason").alias("reason"),
        F.to_json(F.struct(*[F.col(c) for c in raw.columns])).alias("raw_row"))
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/{table}")

    written = spark.read.parquet(f"{out_dir}/registers/{table}").agg(F.count(F.lit(1)).alias("rows_written"))
    quarantined = (spark.read.parquet(f"{out_dir}/quarantine/{table}")
                   .agg(F.count(F.lit(1)).alias("rows_quarantined")))
    key = key_column(table)
    # Collapse to distinct whole rows (key and row fingerprint) with their copy counts;
    # both repeat figures follow from that, and only two columns are shuffled.
    records = (raw.select(key, row_fingerprint(raw.columns).alias("_fp")).groupBy(key, "_fp")
               .agg(F.count(F.lit(1)).alias("_copies")))
    per_key = records.groupBy(key).agg(F.sum("_copies").alias("_rows"))
    repeats = records.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows_read"),
        F.count(F.lit(1)).alias("_distinct_rows"))
    keys = per_key.agg(count_where(F.col("_rows") > 1).alias("repeated_keys"))
    # Each part is a one-row global aggregate, so unioning and folding them keeps one row.
    parts = [
        repeats.select("rows_read", (F.col("rows_read") - F.col("_distinct_rows")).alias("repeated_rows")),
        written, quarantined, keys,
    ]
    cols = ["rows_read", "rows_written", "rows_quarantined", "repeated_rows", "repeated_keys"]
    stacked = None
    for part in parts:
        shaped = part.select(*[F.col(c).cast("long").alias(c) if c in part.columns
                               else F.lit(None).cast("long").alias(c) for c in cols])
        stacked = shaped if stacked is None else stacked.unionByName(shaped)
    return stacked.agg(*[F.max(c).alias(c) for c in cols]).select(F.lit(table).alias("table_name"), *cols)


def register_intake(spark: SparkSession, in_dir: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Intake all six registers; one counts row per register, in register order."""
    for table in REGISTER_NAMES:  # before anything is written
        require_columns(read_raw(spark, register_path(in_dir, table, fmt), fmt), table)
    out = None
    for table in REGISTER_NAMES:
        row = intake_register(spark, in_dir, table, out_dir, fmt)
        out = row if out is None else out.unionByName(row)
    return out


def _intake_sql(table: str, key: str, blank: str) -> str:
    return f"""SELECT '{table}' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE NOT ({blank})) AS BIGINT) AS rows_written,
       CAST(count(*) FILTER (WHERE {blank}) AS BIGINT) AS rows_quarantined,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1)) AS BIGINT)
         AS repeated_keys
FROM {table}"""


# Intake counts for Parquet registers, whose values already carry their declared types:
# only rows with a blank key are quarantined.
REGISTER_INTAKE_SQL = "\nUNION ALL\n".join(
    _intake_sql(t, key_column(t), f"{key_column(t)} IS NULL" if t == "control_tests"
                else f"{key_column(t)} IS NULL OR trim({key_column(t)}, ' ') = ''")
    for t in REGISTER_NAMES)
