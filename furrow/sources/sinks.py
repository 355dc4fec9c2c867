"""Sinks that are safe to re-run: versioned tables, idempotent appends, sorted outputs.

A stored table is a folder of complete versions ``v=<n>``.  Each write goes
to a fresh staging folder inside it and is renamed to the next version only
when complete, so a job stopped midway leaves no partial version, and
replacing a table means adding a newer version; nothing already written is
ever deleted.  Readers take the newest version.

Tables that several jobs append to or change at once also keep numbered
commits, each the list of data files that make up the table.  A job whose
commit number was taken by another job reads the table again and repeats its
change, so no row is lost or stored twice.  Moving a folder must be atomic, as
it is on HDFS and on local disks.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How often a change is repeated because other jobs committed first.
COMMIT_ATTEMPTS = 50


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def versions(spark: SparkSession, path: str) -> list[int]:
    """Complete versions of the table at ``path``, ascending."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            out.append(int(name[2:]))
    return sorted(out)


def current_path(spark: SparkSession, path: str) -> str | None:
    v = versions(spark, path)
    return f"{path.rstrip('/')}/v={v[-1]}" if v else None


def publish(spark: SparkSession, staging: str, target: str) -> bool:
    """Move a finished folder to ``target`` in one step; False if another job got there first.

    A move onto an existing folder fails or ends inside it, which tells the loser of a race.
    """
    fs, staged = _fs(spark, staging)
    _, final = _fs(spark, target)
    if fs.exists(final):
        return False
    fs.mkdirs(final.getParent())
    return fs.rename(staged, final) and not path_exists(spark, f"{target}/{staged.getName()}")


def publish_version(spark: SparkSession, staging: str, path: str, force: bool) -> str:
    """Make a finished folder the next version of ``path``, or the first and only one unless ``force`` is set."""
    for _ in range(COMMIT_ATTEMPTS):
        existing = versions(spark, path)
        if existing and not force:
            break
        target = f"{path.rstrip('/')}/v={existing[-1] + 1 if existing else 0}"
        if publish(spark, staging, target):
            return target
        staging = staging if path_exists(spark, staging) else f"{target}/{staging.rsplit('/', 1)[-1]}"
    raise FileExistsError(f"{path} already holds a version; set force to replace it")


def read_current(spark: SparkSession, path: str, fmt: str = "parquet", schema: str | None = None,
                 **options) -> DataFrame:
    """The newest version; ``schema`` declares the types of text formats."""
    cur = current_path(spark, path)
    if cur is None:
        raise FileNotFoundError(f"no complete version of {path}")
    return spark.read.format(fmt).options(**options).load(cur, schema=schema)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", force: bool = False,
                sort_by: Sequence[str] = (), **options) -> str:
    """Write ``df`` as the next version of the table at ``path``; returns the version's path.

    An existing version is an error unless ``force`` is set.
    """
    spark = df.sparkSession
    existing = versions(spark, path)
    if existing and not force:
        raise FileExistsError(f"{path} already holds a table; set force to replace it")
    staging = f"{path.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    out = df.orderBy(*sort_by) if sort_by else df
    out.write.format(fmt).options(**options).mode("errorifexists").save(staging)
    return publish_version(spark, staging, path, force)


def table_files(spark: SparkSession, path: str) -> tuple[int, list[str]]:
    """How many commits the table at ``path`` has, and the data files of the newest one."""
    found = versions(spark, f"{path}/commits")
    if not found:
        return 0, []
    return found[-1] + 1, [r[0] for r in spark.read.text(f"{path}/commits/v={found[-1]}").collect()]


def _read_files(spark: SparkSession, path: str, files: Sequence[str]) -> DataFrame:
    return spark.read.parquet(*[f"{path}/data/{f}" for f in files])


def _write_files(df: DataFrame, path: str, keys: Sequence[str]) -> list[str]:
    """Write ``df`` as data files that each hold a range of ``keys``; they count only once committed."""
    spark, folder = df.sparkSession, uuid.uuid4().hex[:12]
    df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.parquet(f"{path}/data/{folder}")
    fs, p = _fs(spark, f"{path}/data/{folder}")
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    return [f"{folder}/{name}" for name in sorted(names) if name.endswith(".parquet")]


def _commit(spark: SparkSession, path: str, number: int, files: Sequence[str]) -> bool:
    """Make ``files`` the table's content as commit ``number``; False if that number is taken."""
    staging = f"{path}/_staging-{uuid.uuid4().hex[:12]}"
    spark.createDataFrame([(f,) for f in files], "file string").coalesce(1).write.text(staging)
    return publish(spark, staging, f"{path}/commits/v={number}")


def _same_key(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    same = F.lit(True)
    for k in keys:
        same = same & left[k].eqNullSafe(right[k])
    return same


def append_once(new_rows: DataFrame, table_path: str, keys: Sequence[str]) -> DataFrame:
    """Append rows whose ``keys`` the table does not hold yet; returns the rows appended.

    NULL is a key value of its own.  Rows are de-duplicated on ``keys``, then
    anti-joined with the keys stored.  If another job commits meanwhile, the
    keys are read again, so jobs that append at once, a re-run or a restart
    after a stop store nothing twice.
    """
    spark, path = new_rows.sparkSession, table_path.rstrip("/")
    rows = new_rows.dropDuplicates(list(keys))
    for _ in range(COMMIT_ATTEMPTS):
        number, files = table_files(spark, path)
        fresh = rows
        if files:
            held = _read_files(spark, path, files).select(*keys)
            fresh = rows.join(held, _same_key(rows, held, keys), "left_anti")
        added = _write_files(fresh, path, keys)
        appended = _read_files(spark, path, added)
        if appended.isEmpty() or _commit(spark, path, number, files + added):
            return appended
    raise OSError(f"{path} was changed by other jobs {COMMIT_ATTEMPTS} times in a row")


def update_matching(changes: DataFrame, table_path: str, keys: Sequence[str]) -> int:
    """Give the stored rows with the keys of ``changes`` its other columns; returns how many files changed.

    ``changes`` has one row a key.  Only files that hold a row with another
    value are written again; all others stay as they are.
    """
    spark, path = changes.sparkSession, table_path.rstrip("/")
    columns = [c for c in changes.columns if c not in keys]
    new = changes.select(*keys, F.struct(*columns).alias("_new"))
    for _ in range(COMMIT_ATTEMPTS):
        number, files = table_files(spark, path)
        if not files:
            return 0
        rows = _read_files(spark, path, files).withColumn("_file", F.col("_metadata.file_name"))
        differs = ~F.struct(*[rows[c] for c in columns]).eqNullSafe(new["_new"])
        touched = rows.join(new, _same_key(rows, new, keys) & differs, "left_semi").select("_file").distinct()
        names = {r[0] for r in touched.collect()}  # at most the file names that the commit lists anyway
        old = [f for f in files if f.rsplit("/", 1)[-1] in names]
        if not old:
            return 0
        part = _read_files(spark, path, old)
        changed = part.join(new, _same_key(part, new, keys), "left").select(*[
            F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(part[c]).alias(c) if c in columns else part[c]
            for c in part.columns])
        written = _write_files(changed, path, keys)
        if _commit(spark, path, number, [f for f in files if f not in old] + written):
            return len(old)
    raise OSError(f"{path} was changed by other jobs {COMMIT_ATTEMPTS} times in a row")


def read_appended(spark: SparkSession, table_path: str) -> DataFrame:
    """All rows of a table with numbered commits."""
    path = table_path.rstrip("/")
    _, files = table_files(spark, path)
    if not files:
        raise FileNotFoundError(f"nothing was appended to {path}")
    return _read_files(spark, path, files)


def sorted_csv(df: DataFrame, path: str, sort_col: str, force: bool = False) -> str:
    """A CSV version with a header per part, rows globally sorted by ``sort_col``.

    The sort range-partitions the rows, so part files in name order hold the
    rows in ``sort_col`` order and no single task writes the whole output.
    Leading and trailing blanks of text values are kept, as they are data.
    """
    return write_table(df, path, fmt="csv", force=force, sort_by=[sort_col], header="true",
                       ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
