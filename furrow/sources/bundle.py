"""Dataset bundles read with a declared schema, checked, and stored as typed tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from furrow import presets
from furrow.sources.sinks import read_current, write_table
from furrow.sources.tables import table_path


def field_schema(with_target: bool = True) -> StructType:
    cols = presets.FIELD_COLUMNS if with_target else presets.FIELD_COLUMNS[:-1]
    return StructType([
        StructField(c, LongType() if c == presets.ID else DoubleType() if c in presets.MEASURES else StringType())
        for c in cols
    ])


FIELD_BUNDLE_SCHEMAS = {
    "field_train": field_schema(True),
    "field_test": field_schema(False),
    "submission_sample": StructType([StructField(presets.ID, LongType()), StructField(presets.TARGET, StringType())]),
}


def read_declared(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """Read a table and cast it to ``schema``; fails on a missing column or a value its type cannot hold."""
    path = table_path(root, name)
    try:
        stored = spark.read.parquet(path)
    except Exception as exc:
        raise FileNotFoundError(f"table {name} cannot be read from {path}") from exc
    missing = [f.name for f in schema.fields if f.name not in stored.columns]
    if missing:
        raise ValueError(f"table {name} lacks declared columns {missing}")
    stored_types = {f.name: f.dataType for f in stored.schema.fields}
    mismatched = [f for f in schema.fields if stored_types[f.name] != f.dataType]
    if mismatched:
        bad = stored.agg(*[
            F.count_if(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()).alias(f.name)
            for f in mismatched
        ]).first()
        wrong = {f.name: bad[f.name] for f in mismatched if bad[f.name]}
        if wrong:
            raise ValueError(f"table {name} has values that do not fit their declared types: {wrong}")
    return stored.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def bundle_ingest(spark: SparkSession, root: str, out_root: str,
                  schemas: Mapping[str, StructType] = FIELD_BUNDLE_SCHEMAS) -> DataFrame:
    """Read, check and store each table of the bundle; one row per table: table, rows, columns.

    Each table is written as a new complete version that supersedes any
    earlier one, so a restart after a stop stores each table exactly once.
    """
    frames = {name: read_declared(spark, root, name, schema) for name, schema in schemas.items()}
    out = []
    for name, df in frames.items():
        target = f"{out_root.rstrip('/')}/{name}"
        write_table(df, target, force=True)
        stored = read_current(spark, target)
        out.append(stored.agg(F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows"),
                              F.lit(len(stored.columns)).alias("columns")))
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result


def read_csv_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV file or folder with a declared schema.

    The header must name the declared columns in order, and a value that
    does not parse as its column's type fails the read instead of turning
    into NULL; a missing path is a ``FileNotFoundError``.
    """
    from pyspark.errors import AnalysisException

    try:
        df = (spark.read.schema(schema).option("header", True).option("enforceSchema", False)
              .option("mode", "FAILFAST").csv(path))
    except AnalysisException as exc:
        raise FileNotFoundError(f"no CSV data at {path}") from exc
    return df


def read_csv_bundle(spark: SparkSession, root: str,
                    schemas: Mapping[str, StructType] = FIELD_BUNDLE_SCHEMAS) -> dict[str, DataFrame]:
    """Each table of a bundle stored as ``<root>/<name>.csv``, read with its declared schema."""
    return {name: read_csv_declared(spark, f"{root.rstrip('/')}/{name}.csv", schema)
            for name, schema in schemas.items()}
