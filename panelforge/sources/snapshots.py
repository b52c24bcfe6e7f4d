"""Written tables and atomic file replacement.

Jobs never overwrite what they read: each run writes a new folder, and files that readers open
by name are swapped in with a single atomic rename once they are complete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return the table read back from it."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by \
        else df.sparkSession.read.parquet(path).select(*df.columns)


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hadoop_conf, p


def exists(spark: SparkSession, path: str) -> bool:
    _, conf, p = _jvm_path(spark, path)
    return p.getFileSystem(conf).exists(p)


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` onto ``target`` in one atomic rename, replacing any previous file."""
    jvm, conf, src = _jvm_path(spark, source)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(src.toUri(), conf)
    fc.mkdir(dst.getParent(), jvm.org.apache.hadoop.fs.permission.FsPermission.getDirDefault(), True)
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    rename_opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    rename_opts[0] = overwrite
    fc.rename(src, dst, rename_opts)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder, in order."""
    _, conf, p = _jvm_path(spark, path)
    return sorted(s.getPath().getName() for s in p.getFileSystem(conf).listStatus(p))


def write_text(spark: SparkSession, text: str, target: str) -> None:
    """Write a small UTF-8 file and swap it in atomically."""
    staging = f"{target}.staging-{uuid.uuid4().hex}"
    _, conf, p = _jvm_path(spark, staging)
    out = p.getFileSystem(conf).create(p)
    out.write(bytearray(text.encode()))
    out.close()
    replace_file(spark, staging, target)


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created in the same run (a staging folder)."""
    _, conf, p = _jvm_path(spark, path)
    p.getFileSystem(conf).delete(p, True)


def _csv_parts(df: DataFrame, staging: str, header: bool, options: dict) -> list[str]:
    df.write.mode("errorifexists").options(**options).option("header", header).option("encoding", "UTF-8").csv(staging)
    return [f"{staging}/{name}" for name in child_names(df.sparkSession, staging) if name.startswith("part-")]


def single_csv(df: DataFrame, target: str, **options) -> str:
    """Write a small table as exactly one CSV file at ``target`` and swap it in atomically.

    Spark writes the rows, in their current order, through one task into a staging folder next
    to the target; the lone part file is then renamed onto ``target``. A reader of ``target``
    sees the previous complete file or the new complete file, never a partial one.
    """
    spark = df.sparkSession
    staging = f"{target}.staging-{uuid.uuid4().hex}"
    parts = _csv_parts(df.coalesce(1), staging, True, options)
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part file in {staging}, found {len(parts)}")
    replace_file(spark, parts[0], target)
    delete_own(spark, staging)
    return target


def ordered_csv(df: DataFrame, order: list[Column], target: str, **options) -> str:
    """Write a table of any size as one CSV file in ``order`` and swap it in atomically.

    Each task sorts and formats one range of the rows. What is left for one place is to put the
    finished parts together, a copy of bytes that needs no memory for them.
    """
    spark = df.sparkSession
    staging = f"{target}.staging-{uuid.uuid4().hex}"
    parts = _csv_parts(df.orderBy(*order), f"{staging}/parts", False, options)
    jvm, conf, whole = _jvm_path(spark, f"{staging}/whole")
    fs = whole.getFileSystem(conf)
    out = fs.create(whole)
    out.write(bytearray((",".join(df.columns) + "\n").encode()))
    for part in parts:
        source = fs.open(jvm.org.apache.hadoop.fs.Path(part))
        jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, conf, False)
        source.close()
    out.close()
    replace_file(spark, f"{staging}/whole", target)
    delete_own(spark, staging)
    return target
