"""Lineage cuts that survive lost executors."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from capcast.session import checkpoint_root

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame) -> DataFrame:
    """Compute a table once and read it back from the cluster's shared checkpoint folder.

    The table is Parquet, which takes a fraction of a checkpoint's disk and lets
    later steps read only the columns they need. Spark deletes the shuffle files
    of finished steps when the driver's JVM collects garbage. A job of many short
    steps may never fill its heap, so this asks for a collection before each
    step; else their files would pile up.
    """
    spark = df.sparkSession
    spark.sparkContext._jvm.System.gc()
    folder = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(folder)
    table = spark.read.schema(df.schema).parquet(folder)
    _folders[table] = folder
    return table


def released(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned and that no later step reads."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
