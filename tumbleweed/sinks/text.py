"""Plain text and delimited outputs.

Lines are rendered with column expressions first (``functions.render``), so
fields are written verbatim: no header, quoting or escaping.  A single output
file is offered because a downstream reader expects one.  In a shared folder all
tasks write their own stretch of it.  Other file systems only append to files, so
there one task writes it; the rows are then repartitioned (not coalesced) so that
the work before the write keeps its parallelism.
"""

from __future__ import annotations

import glob
import os
import shutil
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tumbleweed.functions.times import TENTHS_FORMAT, format_ts


def write_lines(lines: DataFrame, path: str, column: str = "line",
                files: int | None = 1) -> None:
    """Write one text line per row to ``path``, replacing earlier output.

    ``files=None`` keeps one file per partition, for outputs too large for a
    single writer.
    """
    out = lines.select(column)
    spark = lines.sparkSession
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    in_folder = files == 1 and system.getUri().getScheme() == "file"
    if files is not None and not in_folder:
        out = out.repartition(files)
    out.write.mode("overwrite").text(path)
    if in_folder:
        _join_files(spark, system.makeQualified(target).toUri().getPath())


def _join_files(spark: SparkSession, folder: str) -> None:
    """Make one file of those that were just written to ``folder``, in their order.

    Each task copies one of them to its place in the whole, so none handles all lines.
    """
    parts = sorted(glob.glob(f"{glob.escape(folder)}/part-*"))
    if len(parts) < 2:
        return
    whole = f"{folder}/_whole"
    open(whole, "xb").close()

    def copy(part: tuple[str, int]) -> None:
        # Written through: a network folder's cache writes full pages, also over a neighbour's bytes.
        place = os.open(whole, os.O_WRONLY | os.O_DSYNC)
        with open(part[0], "rb") as source, open(place, "wb") as out:
            out.seek(part[1])
            shutil.copyfileobj(source, out, 8 << 20)

    starts = accumulate(map(os.path.getsize, parts), initial=0)
    spark.sparkContext.parallelize(list(zip(parts, starts)), len(parts)).foreach(copy)
    for part in parts:
        os.remove(part)
        checksum = f"{folder}/.{os.path.basename(part)}.crc"
        if os.path.exists(checksum):
            os.remove(checksum)
    os.rename(whole, parts[0])


def declare_delimited_table(spark: SparkSession, name: str, columns: str, path: str,
                            sep: str = "|") -> None:
    """Register the delimited files in ``path`` as table ``name`` of ``columns``.

    A table of that name stays if it lies in ``path``; one that lies elsewhere
    is an error.  Rows are added with ``insert_overwrite``.  Values have no
    quotes, so an empty string and a null both read back as null, and a value
    holding the separator does not read back as one field.
    """
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {name} ({columns}) USING csv
        OPTIONS (path '{path}', sep '{sep}', quote '', escape '', lineSep '\\n', timeZone 'UTC',
                 ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false',
                 timestampFormat '{TENTHS_FORMAT}')"""
    )
    if _location(spark, name).split(":", 1)[-1].rstrip("/") != path.split(":", 1)[-1].rstrip("/"):
        raise ValueError(f"table {name} exists and does not lie in {path}")


def _location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Location'")
    return rows.first()["data_type"]


def insert_overwrite(rows: DataFrame, name: str, sep: str = "|", files: int | None = 1) -> None:
    """Replace the contents of the declared table ``name`` with ``rows`` (by position).

    Column types must be those declared.  Values are written as they are, nulls
    as empty fields and times in UTC to a tenth of a second.
    """
    spark = rows.sparkSession
    declared = [f.dataType for f in spark.table(name).schema.fields]
    if declared != [f.dataType for f in rows.schema.fields]:
        raise TypeError(f"{name} takes {declared}, not {rows.dtypes}")
    fields = [format_ts(F.col(f"`{f.name}`"), TENTHS_FORMAT) if f.dataType == T.TimestampType()
              else F.col(f"`{f.name}`").cast("string") for f in rows.schema.fields]
    line = F.concat_ws(sep, *[F.coalesce(f, F.lit("")) for f in fields])
    write_lines(rows.select(line.alias("line")), _location(spark, name), files=files)
    spark.catalog.refreshTable(name)
