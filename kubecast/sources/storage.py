"""Moves and removals in the store that Spark writes to, for files that Spark's writers cannot name.

These steps run on Spark's driver and touch a few files each; the data stays where it is.
"""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _at(spark: SparkSession, path: str):
    """(Hadoop path, its file system)."""
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself has written in this run."""
    where, system = _at(spark, path)
    system.delete(where, True)


def write_named_json(rows: DataFrame, name: str, names: list[str], out_dir: str, staging: str, parts: int = 1) -> None:
    """Write the rows of every value of column ``name`` as JSON lines in ``<out_dir>/<value>``.

    Each value in ``names`` gets a file, an empty one if it has no rows, and an existing file is
    replaced in one step.  With ``parts`` above one a value's rows are spread over as many tasks
    and files, ``<out_dir>/<value>``, ``<out_dir>/<value>.1`` and so on.  ``staging`` is a new
    folder beside the result; it is removed at the end.
    """
    from pyspark.sql import functions as F

    spark = rows.sparkSession
    jvm = spark.sparkContext._jvm
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(parts)).cast("int")
    spread = rows.withColumns({"__name": F.col(name), "__part": part}).repartition("__name", "__part")
    spread.write.partitionBy("__name", "__part").json(staging)
    found, system = {}, None
    where, system = _at(spark, staging)
    for status in system.globStatus(jvm.org.apache.hadoop.fs.Path(where, "*/*/part-*")) or []:
        value, number = re.search(r"/__name=([^/]+)/__part=(\d+)/[^/]+$", status.getPath().toString()).groups()
        found[unquote(unquote(value)), int(number)] = status.getPath()
    target, system = _at(spark, out_dir)
    system.mkdirs(target)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(system.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    replace = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    replace[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    for value in names:
        for number in range(parts):
            # Built from parts, as names with colons are no valid relative URIs.
            final = jvm.org.apache.hadoop.fs.Path(target, value + (f".{number}" if number else ""))
            if (value, number) in found:
                context.rename(found[value, number], final, replace)
            else:
                system.create(final, True).close()
    delete_folder(spark, staging)
