"""CSV uploads: reading a folder of files with one header layout, and CSV sinks.

Header names are made safe (every character outside ``[a-zA-Z0-9_]`` becomes ``_``)
and, of same-named columns, the first is kept. Cells that are empty or a missing token
read as null; every other cell keeps its exact text, including white space and line
breaks inside quotes.
"""

from __future__ import annotations

import csv
import io
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpulse.functions.values import null_if_missing
from fieldpulse.session import ensure_on_executors

_UNSAFE = re.compile(r"[^a-zA-Z0-9_]")
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Every cell quoted and its white space preserved.
EXACT_CELLS = {"quoteAll": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# The value that stands for null in the name of a partition folder.
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def safe_header(names: list[str]) -> list[tuple[int, str]]:
    """(position, safe name) of the columns kept: first of each safe name wins."""
    kept, seen = [], set()
    for i, name in enumerate(names):
        safe = _UNSAFE.sub("_", name)
        if safe not in seen:
            seen.add(safe)
            kept.append((i, safe))
    return kept


def _header_line(spark: SparkSession, path: str) -> list[str]:
    # Schema discovery: the first line of one file, as a CSV record.
    first = spark.read.text(path).limit(1).collect()
    if not first:
        return []
    return next(csv.reader(io.StringIO(first[0][0])))


@contextmanager
def _few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let each task list many folders: by default there is one for every folder, up to 10,000,
    and starting it takes far longer than listing a folder with one file."""
    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(_LISTING_TASKS, before)


def read_csv_uploads(spark: SparkSession, path: str, header: list[str] | None = None) -> DataFrame:
    """Read every CSV file under ``path`` (one header layout) as text columns.

    Adds ``_file_path``, the file each row came from. Files are read whole
    (``multiLine``), since quoted cells may hold line breaks.
    """
    names = header if header is not None else _header_line(spark, path)
    kept = safe_header(names)
    schema = ", ".join(f"c{i} string" for i in range(len(names)))
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .schema(schema)
    )
    with _few_listing_tasks(spark):
        raw = reader.csv(path)
    return raw.select(
        F.col("_metadata.file_path").alias("_file_path"),
        *[null_if_missing(F.col(f"c{i}")).alias(safe) for i, safe in kept],
    )


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None, options: dict[str, str] | None = None) -> None:
    """Write with a header, every cell quoted, white space preserved, no index column.

    ``options`` of Spark's CSV writer take the place of this cell format.
    """
    writer = df.write.mode("errorifexists").option("header", True).options(**(options or EXACT_CELLS))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def _mounted(spark: SparkSession, path: str) -> str | None:
    """``path`` as programs on every host open it, or None if it lies in a store that isn't mounted."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = target.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(target).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def write_csv_per_file(rows: DataFrame, path: str, name: str = "source_file", options: dict[str, str] | None = None) -> None:
    """Write the rows of each ``file`` as one CSV with a header, ``path/files/file=<file>/*.csv``.

    The table ``path/manifest`` maps each ``file``, a key that is safe in paths, to its ``name`` and
    number of ``rows``. It appears once all files are complete. Cells are formatted by Spark with the ``options`` of its CSV writer.

    In a mounted folder Spark's own writer starts processes to set the permissions of every file,
    which takes far longer than writing a small one. There the tasks write the formatted lines themselves.
    """
    spark, options = rows.sparkSession, options or {"escape": '"'}
    cells = [c for c in rows.columns if c not in ("file", name)]
    folder = _mounted(spark, f"{path}/files")
    if folder is None:
        # One task per file, so each file folder holds exactly one CSV.
        write_csv(rows.select("file", *cells).repartition("file"), f"{path}/files", ["file"], options)
        rows.groupBy("file", name).agg(F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(f"{path}/manifest")
        return

    ensure_on_executors(spark)
    header = spark.range(1).select(F.to_csv(F.struct(*[F.lit(c).alias(c) for c in cells]), options)).first()[0]

    def parts(batch: pa.RecordBatch) -> Iterator[tuple[str, str, int, pa.Buffer]]:
        """Key, name, number of lines and text of each file in the batch, whose rows are sorted by file."""
        files = pc.run_end_encode(batch["file"], run_end_type=pa.int32())
        ends = files.run_ends.to_pylist()
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), batch["_line"]), "")
        for file, start, end, text in zip(files.values.to_pylist(), [0, *ends], ends, texts):
            yield file, batch[name][start].as_py(), end - start, text.as_buffer()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = []
        in_order = (part for batch in batches if batch.num_rows for part in parts(batch))
        for file, of_file in groupby(in_order, key=lambda part: part[0]):
            target = f"{folder}/file={file}"
            os.makedirs(target, exist_ok=True)
            # A task that is run again replaces whole files only.
            partial = f"{target}/_{uuid4().hex}"
            count = 0
            with open(partial, "wb") as out:
                out.write(f"{header}\n".encode())
                for _, named, lines, text in of_file:
                    out.write(text)
                    count += lines
            os.replace(partial, f"{target}/part-00000.csv")
            written.append({"file": file, name: named, "rows": count})
        yield pa.RecordBatch.from_pylist(written, pa.schema({"file": pa.string(), name: pa.string(), "rows": pa.int64()}))

    line = F.to_csv(F.struct(*cells), options)
    if len(cells) == 1:  # to_csv gives no line for a null that is a row's only cell
        line = F.when(F.col(cells[0]).isNull(), F.lit('""')).otherwise(line)
    line = F.concat(line, F.lit("\n")).alias("_line")
    lines = rows.select(F.coalesce("file", F.lit(_NULL_FOLDER)).alias("file"), name, line)
    files = lines.repartition("file").sortWithinPartitions("file").mapInArrow(write_files, f"file string, `{name}` string, rows bigint")
    files.withColumn("file", F.nullif("file", F.lit(_NULL_FOLDER))).write.mode("errorifexists").parquet(f"{path}/manifest")
