"""Month-partitioned Parquet stores and the exported report file.

Final trips and indicator rows are stored as Parquet partitioned by
``year_month``. A write replaces exactly the months it is told about and
leaves every other month alone, so a rerun of any month is idempotent and
months can be refreshed independently. Reads prune to the requested month
partitions before a single file is opened.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.schemas import MONTH


class MissingMonthsError(ValueError):
    """Requested months that the store does not hold."""

    def __init__(self, months: Iterable[str]):
        self.months = sorted(months)
        super().__init__("months not stored: " + ", ".join(self.months))


def write_months(
    df: DataFrame,
    path: str,
    months: Iterable[str] | None = None,
    fmt: str = "parquet",
) -> list[str]:
    """Write ``df`` partitioned by ``year_month``, replacing only its months.

    Dynamic partition overwrite replaces every month that has rows in ``df``
    and leaves all other stored months untouched. Each month of ``months``
    that ends up without rows is overwritten by an empty file of the same
    schema, so a reselected month never keeps stale rows.
    The months written are observed during the same job (no second pass over
    the data). Returns the months that were emptied.
    """
    spark = df.sparkSession
    seen = Observation("written_months")
    # Without the hint, every task would write a file of its own for each month.
    observed = df.hint("rebalance", MONTH).observe(seen, F.collect_set(F.col(MONTH)).alias("months"))
    (
        observed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH)
        .format(fmt)
        .save(path)
    )
    written = set(seen.get.get("months") or [])
    emptied = sorted(set(months or []) - written)
    if emptied:
        data_schema = T.StructType([f for f in df.schema.fields if f.name != MONTH])
        empty = spark.createDataFrame([], data_schema)
        for month in emptied:
            empty.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/{MONTH}={month}")
    return emptied


def read_months(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    months: Iterable[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read a month-partitioned store, only the partitions of ``months`` when given.

    The schema fixes every column type, so ``year_month`` stays text and is
    never inferred as a number. The month filter is a partition filter: files
    of other months are not listed into the scan.
    """
    df = spark.read.schema(schema).format(fmt).load(path)
    if months is not None:
        df = df.where(F.col(MONTH).isin(sorted(set(months))))
    return df.select(*schema.names)


def stored_months(spark: SparkSession, path: str, schema: T.StructType, months: Iterable[str]) -> set[str]:
    """The months of ``months`` that hold at least one stored row.

    Only the partition column of the requested partitions is read, so this
    touches file footers, not data pages; the result has one value per month.
    """
    df = read_months(spark, path, schema, months)
    return {r[0] for r in df.select(MONTH).distinct().collect()}


def read_months_checked(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    months: Iterable[str],
    fmt: str = "parquet",
) -> DataFrame:
    """Read the rows of ``months`` and fail, naming them, if any month is missing."""
    wanted = sorted(set(months))
    missing = set(wanted) - stored_months(spark, path, schema, wanted)
    if missing:
        raise MissingMonthsError(missing)
    return read_months(spark, path, schema, wanted, fmt)


REPORT_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""'}


def export_report(df: DataFrame, path: str, order_by: str = MONTH) -> str:
    """Write ``df`` as one CSV file with a header line, sorted by ``order_by``.

    Values holding commas, quotes or apostrophes are quoted and quotes are
    doubled, so every value reads back unchanged; doubles are written in
    their shortest round-trip form. The report holds one line per stored
    month, so gathering it into one file is bounded by the month count.
    Returns the path of the written file.
    """
    writer = df.repartition(1).sortWithinPartitions(order_by).write.mode("overwrite")
    for key, value in REPORT_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = [s.getPath().toString() for s in fs.listStatus(hadoop_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one report file in {path}, found {len(parts)}")
    return parts[0]


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported report back with the same quoting rules."""
    reader = spark.read.schema(schema)
    for key, value in REPORT_OPTIONS.items():
        reader = reader.option(key, value)
    return reader.option("enforceSchema", "false").csv(path)
