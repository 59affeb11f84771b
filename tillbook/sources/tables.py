"""Reading the stored tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers only declare the scan; column pruning and filter pushdown happen when
the caller's plan is optimised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The stored tables of the bookkeeping domain, in inventory order.
STORED_TABLES = (
    "store_map",
    "ledger_entries",
    "import_files",
    "ledger_lines",
    "import_log",
    "statement_cells",
    "income_statement",
)

# The business columns of the ledger, as dashboards and filters return them.
LEDGER_COLUMNS = (
    "id",
    "date",
    "amount",
    "category",
    "subcategory",
    "description",
    "store_location",
    "payment_method",
)

LEDGER_SCHEMA_DDL = (
    "id BIGINT, date TIMESTAMP_NTZ, amount DECIMAL(18,2), category STRING, "
    "subcategory STRING, description STRING, store_location STRING, "
    "payment_method STRING, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
)

INCOME_STATEMENT_DDL = (
    "pc_number STRING, statement_date DATE, category STRING, account STRING, amount DECIMAL(18,2)"
)

IMPORT_LOG_DDL = (
    "id BIGINT, filename STRING, file_hash STRING, import_date TIMESTAMP_NTZ, "
    "rows_imported BIGINT, status STRING"
)


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one stored table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the stored ledger of a data folder."""
    return read_table(spark, data_dir, "ledger_entries")


def run_folders(spark: SparkSession, root: str, finished: bool = False) -> list[str]:
    """Sub-folders of ``root`` (one per run), listed fresh from the file system.

    With ``finished``, only those that a write has completed: Spark leaves a marker there once all files are in place.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(
        st.getPath().toString()
        for st in fs.listStatus(hpath)
        if st.isDirectory() and "=" in st.getPath().getName()
        and not (finished and not fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")))
    )


def read_runs(spark: SparkSession, root: str, ddl: str) -> DataFrame:
    """Every run folder written under ``root`` (``root/<key>=<run>/``), with the run key as a column.

    Jobs append by adding a new folder per run and never rewrite one, so the
    folders are listed afresh here (a session caches the listing of a path it
    has read) and read as explicit paths, which are stable once written.  A run
    whose write was stopped midway doesn't count.
    """
    folders = run_folders(spark, root, finished=True)
    if not folders:
        return spark.createDataFrame([], ddl)
    return spark.read.schema(ddl).option("basePath", root).parquet(*folders)
