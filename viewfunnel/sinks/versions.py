"""Partitioned tables that readers never see half-written.

New rows go to a folder of their own beside the old ones.  A numbered list then
names the folder of each partition in force.  It appears as one file in one step,
and readers follow the newest.  A writer that stops at any point before that
leaves the table as it was.  A table takes one writer at a time.

Reading opens the newest list and the folders it names, so it costs the same
however often the table was published.  Replaced folders stay on disk until
the table's owner removes them.
"""

from __future__ import annotations

import uuid
from collections import Counter
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Where a partition lies, and how many its version wrote.
PLACE = [T.StructField("folder", T.StringType()), T.StructField("beside", T.LongType())]

# Spark names the folder of an empty text like that of NULL, so an empty
# partition value is stored as this instead.
EMPTY = "\x01"


def clustered(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows gathered by ``columns`` ahead of a write partitioned by them.

    A rebalance lets adaptive execution merge small partitions into few
    files and split the rows of a hot value (a tenant or day holding a
    large share of the rows) over several tasks, each writing its own file
    in that value's folder, so no single task writes a whole hot partition.
    """
    return df.hint("rebalance", *columns)


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if there is no such."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return [status.getPath().getName() for status in store.listStatus(path)] if store.exists(path) else []


def newest_list(spark: SparkSession, path: str, keys: list[T.StructField]) -> tuple[DataFrame | None, int]:
    """The partitions in force (``keys`` and ``PLACE``), and the greatest number a
    list was begun under; None when nothing was published yet.

    A list without its file was never finished and doesn't count.
    """
    numbers = sorted(int(name.partition("=")[2]) for name in file_names(spark, f"{path}/versions") if name.startswith("number="))
    for number in reversed(numbers):
        folder = f"{path}/versions/number={number}"
        if any(name.endswith(".parquet") for name in file_names(spark, folder)):
            return spark.read.schema(T.StructType([*keys, *PLACE])).parquet(folder), numbers[-1]
    return None, numbers[-1] if numbers else 0


def same_partition(a: DataFrame, b: DataFrame, columns: list[str]) -> Column:
    return reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in columns])


def swapped(rows: DataFrame, columns: list[str], old: str, new: str) -> DataFrame:
    """``rows`` with ``new`` wherever a text column of ``columns`` holds ``old``."""
    texts = [c for c in columns if rows.schema[c].dataType == T.StringType()]
    return rows.withColumns({c: F.when(F.col(c) == old, new).otherwise(F.col(c)) for c in texts}) if texts else rows


def publish(rows: DataFrame, path: str, partition_by: list[str], replaced: DataFrame | None = None) -> None:
    """Put ``rows`` in the place of the partitions listed in ``replaced``, or of
    the whole table when that is None.

    Every partition of ``rows`` must be in ``replaced``; one that is listed but
    has no rows ends empty.  ``rows`` may be read from the table itself.
    """
    spark = rows.sparkSession
    keys = [T.StructField(c, rows.schema[c].dataType) for c in partition_by]
    held, number = newest_list(spark, path, keys)
    version = f"{path}/data/version={uuid.uuid4().hex}"
    clustered(swapped(rows, partition_by, "", EMPTY), partition_by).write.partitionBy(*partition_by).parquet(version)
    written = spark.read.schema(rows.schema).parquet(version).select(*partition_by, "_metadata.file_path").distinct().collect()
    # One row per partition: as many as the folders Spark itself lists.
    folders = {(*row[:-1], unquote(row.file_path).rpartition("/")[0]) for row in written}
    rows_listed = [(*folder, len(folders)) for folder in sorted(folders, key=str)]
    listed = swapped(spark.createDataFrame(rows_listed, T.StructType([*keys, *PLACE])), partition_by, EMPTY, "")
    if held is not None and replaced is not None:
        listed = listed.unionByName(held.join(replaced, same_partition(held, replaced, partition_by), "left_anti"))
    listed.coalesce(1).write.parquet(f"{path}/versions/number={number + 1}")


def read_published(spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str]) -> DataFrame:
    """The rows in force; none when nothing was published yet."""
    held, _ = newest_list(spark, path, [schema[c] for c in partition_by])
    if held is None or not (places := held.select("folder", "beside").collect()):
        return spark.createDataFrame([], schema)
    # A version of which every partition is in force is opened as one folder.
    version_of = {row.folder: row.folder.rsplit("/", len(partition_by))[0] for row in places}
    in_force = Counter(version_of.values())
    whole = {version_of[row.folder] for row in places if in_force[version_of[row.folder]] == row.beside}
    parts = [folder for folder, version in version_of.items() if version not in whole]
    rows = spark.read.schema(schema).option("basePath", f"{path}/data").parquet(*whole, *parts)
    return swapped(rows.select(*schema.names), partition_by, EMPTY, "")
