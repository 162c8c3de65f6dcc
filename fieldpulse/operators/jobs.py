"""Jobs over many files that go on when one file fails, and the log of their runs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JOB_LOG = (
    "run_id string, source_file string, job_kind string, status string, original_rows bigint, cleaned_rows bigint, "
    "quality_score double, quality_grade string, error string, started_at timestamp, ended_at timestamp"
)
# The log keeps the beginning of an error's text.
ERROR_CHARACTERS = 500


def run_apart(files: DataFrame, work: Callable[[DataFrame], DataFrame], kind: str, run_id: str) -> list[DataFrame]:
    """Log rows of a job over all ``files`` (source_file, original_rows).

    ``work`` takes files, does the job for all of them at once and returns what it has written
    about each. If that fails, the files are halved by a hash of their names, and each half is
    tried by itself, until a failure belongs to a single file, which is logged with its error. So
    a run without failures costs one pass, and each failing file a few more over ever fewer files.
    """
    out, open_ = [], [(files, 0)]
    while open_:
        part, halvings = open_.pop()
        started = datetime.now(timezone.utc)
        try:
            done = work(part).withColumns({"status": F.lit("completed"), "error": F.lit(None).cast("string")})
        except (PySparkException, Py4JJavaError) as error:
            if part.limit(2).count() > 1:
                half = F.xxhash64("source_file", F.lit(halvings)) % 2 == 0
                open_ += [(part.filter(half), halvings + 1), (part.filter(~half), halvings + 1)]
                continue
            done = part.withColumns({"status": F.lit("failed"), "error": F.lit(str(error)[:ERROR_CHARACTERS])})
        times = {"started_at": F.lit(started), "ended_at": F.lit(datetime.now(timezone.utc))}
        out.append(done.withColumns({"run_id": F.lit(run_id), "job_kind": F.lit(kind), **times}))
    return out


def job_statistics(log: DataFrame) -> DataFrame:
    """Logged jobs of each kind, in total and by status."""
    return log.groupBy("job_kind").agg(
        F.count(F.lit(1)).alias("total_jobs"),
        *[F.count_if(F.col("status") == s).alias(s) for s in ("completed", "failed", "processing")],
    )
