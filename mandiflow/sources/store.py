"""Written tables: the raw batch store, the ledger, feature outputs, CSV copies.

Every writer goes through Spark's commit protocol (files become visible only
when the job commits), so a lost executor or a retried task never leaves
partial output behind.  Paths are arguments; nothing here picks a location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mandiflow import schemas
from mandiflow.operators.contract import select_contract
from mandiflow.session import shared_dir


def _has_data(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds data files (not only markers such as ``_SUCCESS``).

    Errors of the file system are raised: a store that cannot be read is not an empty one.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    client = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not client.exists(folder):
        return False
    return any(not st.getPath().getName().startswith(("_", ".")) for st in client.listStatus(folder))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a written table with its schema, or an empty typed frame when absent."""
    if not _has_data(spark, path):
        return spark.createDataFrame([], schema)
    return select_contract(spark.read.schema(schema).format(fmt).load(path), schema)


def staged(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table that is read more than once, and read it back.

    Parquet takes a fraction of the space of a checkpoint, and each reader gets only its columns.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_range_of(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` lies between the least and greatest of ``values`` (one column).

    The two bounds are fetched first and filtered for as literals, so the scan
    of ``df`` skips partitions, files and row groups that cannot match.
    """
    low, high = values.agg(F.min(values.columns[0]), F.max(values.columns[0])).first()
    return df.where(F.col(column).between(F.lit(low), F.lit(high)))


# ----------------------------------------------------------- raw batch store


def land_raw_batches(df: DataFrame, store: str) -> None:
    """Land quotes into a store partitioned by ``batch_id``.

    Dynamic partition overwrite replaces exactly the batches present in
    ``df``, so landing a batch again replaces it instead of adding to it, and
    a batch without rows writes no file.  Rows are clustered by batch before
    the write with a rebalance on ``batch_id``: adaptive execution groups each
    batch's rows into few right-sized files and splits a batch that holds a
    large share of the rows across several tasks instead of one.
    """
    (
        df.select(*schemas.RAW_COLUMNS)
        .hint("rebalance", "batch_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(store)
    )


def land_raw_batch(df: DataFrame, store: str, batch_id: str) -> None:
    """Land ``df`` as one batch labelled ``batch_id``, replacing an earlier attempt."""
    land_raw_batches(df.withColumn("batch_id", F.lit(batch_id)), store)


def read_batch_store(spark: SparkSession, store: str) -> DataFrame:
    """All landed rows with the 13 raw columns in order; empty and typed when nothing landed."""
    return read_or_empty(spark, store, schemas.QUOTES_RAW)


def latest_batch(raw: DataFrame) -> DataFrame:
    """Rows of the greatest ``batch_id`` (stamps sort in time order).

    The greatest stamp is fetched first and filtered for as a literal, so a
    store partitioned by ``batch_id`` reads that batch's files only.
    """
    newest = raw.agg(F.max("batch_id")).first()[0]
    return raw.where(F.col("batch_id") == F.lit(newest))


# ------------------------------------------------------------------ ledger

# The ledger store also records which run logged each key, so a retried run
# can ignore its own earlier writes.
LEDGER_STORE = T.StructType([*schemas.LEDGER.fields, T.StructField("logged_by", T.StringType(), True)])


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger store with its run column; empty when it was never created."""
    return read_or_empty(spark, path, LEDGER_STORE)


def create_ledger_if_absent(spark: SparkSession, path: str, initial: DataFrame | None = None) -> bool:
    """Create the ledger store (from ``initial`` rows, if given) unless it exists.

    Rows are stored in day order, so a reader of a few days skips the other files.
    """
    if _has_data(spark, path):
        return False
    rows = initial if initial is not None else spark.createDataFrame([], schemas.LEDGER)
    ordered = rows.select(*schemas.LEDGER_COLUMNS).repartitionByRange(*schemas.LEDGER_COLUMNS).distinct()
    ordered.sortWithinPartitions("date_scraped").withColumn("logged_by", F.lit(None).cast("string")).write.mode(
        "ignore"
    ).parquet(path)
    return True


def append_ledger(spark: SparkSession, path: str, keys: DataFrame, logged_by: str | None = None) -> DataFrame:
    """Append ledger keys not already present (all four columns equal); returns them.

    Appending the same keys again adds nothing, so the ledger never holds a
    row twice.  The new keys are staged under the shared checkpoint folder
    first, so the append does not read the files it writes.
    """
    shared_dir(spark)
    create_ledger_if_absent(spark, path)
    keys = keys.select(*schemas.LEDGER_COLUMNS).distinct().checkpoint(eager=True)
    # Only ledger rows of the days being appended can match.
    current = in_range_of(read_ledger(spark, path), "date_scraped", keys.select("date_scraped"))
    new = keys.join(current.select(*schemas.LEDGER_COLUMNS), schemas.LEDGER_COLUMNS, "left_anti")
    new = new.withColumn("logged_by", F.lit(logged_by).cast("string")).checkpoint(eager=True)
    new.write.mode("append").parquet(path)
    return new.select(*schemas.LEDGER_COLUMNS)


def repair_ledger(spark: SparkSession, path: str, missing: DataFrame) -> None:
    """Append ``missing`` ledger rows (with their run column).

    The rows are staged first, so the append does not read the files it writes,
    and nothing already logged is rewritten: a stop leaves the ledger whole.
    """
    shared_dir(spark)
    missing.checkpoint(eager=True).write.mode("append").parquet(path)


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a table with ``df``, even when ``df`` is computed from it.

    The result is checkpointed to the shared folder first, which cuts its
    lineage to the old files before they are overwritten.
    """
    shared_dir(df.sparkSession)
    df.checkpoint(eager=True).write.mode("overwrite").format(fmt).save(path)


# --------------------------------------------------------- feature outputs


def feature_parquet_path(root: str, stamp: str) -> str:
    return f"{root.rstrip('/')}/features_{stamp}.parquet"


def analyst_csv_path(root: str, stamp: str) -> str:
    return f"{root.rstrip('/')}/features_{stamp}.csv"


# Spreadsheets and most CSV readers expect a quote inside a field to be doubled.
_CSV = {"header": True, "escape": '"'}
# A field that no label equals: unquoted empty fields then read as null, quoted ones as empty text.
_NO_LABEL = "\u0001"


def write_feature_parquet(df: DataFrame, root: str, stamp: str, schema: T.StructType = schemas.FEATURE_TABLE) -> str:
    """Write the feature table (typed contract columns) to a stamped path, replacing it."""
    path = feature_parquet_path(root, stamp)
    select_contract(df, schema).write.mode("overwrite").parquet(path)
    return path


def write_analyst_csv(
    df: DataFrame,
    path: str,
    schema: T.StructType = schemas.FEATURE_TABLE,
    max_rows_per_file: int = schemas.WORKSHEET_MAX_DATA_ROWS,
) -> str:
    """Header CSV in contract order, each file small enough for one worksheet.

    Nulls are empty fields; doubles are written in their shortest exact form,
    so they read back equal; leading and trailing spaces of labels are kept.
    ``maxRecordsPerFile`` splits large partitions
    across files instead of funnelling everything through one writer.
    """
    (
        select_contract(df, schema)
        .write.mode("overwrite")
        .options(**_CSV)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxRecordsPerFile", max_rows_per_file)
        .csv(path)
    )
    return path


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**_CSV, enforceSchema=False, nullValue=_NO_LABEL).csv(path)


def write_lookup_csv(df: DataFrame, path: str, if_absent: bool = False) -> None:
    """A lookup as header CSV in its own column order; replaced, or written only when missing."""
    (
        df.write.mode("ignore" if if_absent else "overwrite")
        .options(**_CSV)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


# Reference SQL (DuckDB dialect), for the tests.
LATEST_BATCH_SQL = "SELECT * FROM quotes_raw WHERE batch_id = (SELECT max(batch_id) FROM quotes_raw)"
LANDED_QUOTES_SQL = "SELECT * FROM quotes_raw"
LOOKUP_ROW_COUNTS_SQL = """
SELECT 'soil' AS lookup, count(*) AS n_rows FROM soil_lookup
UNION ALL SELECT 'crop', count(*) FROM crop_metadata
"""
