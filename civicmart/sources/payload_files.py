"""Payloads as a downloader leaves them: one file per body, and a list of the requests.

The folder holds ``requests/``, JSON lines with a request each: its columns and ``file``, the name
of the body's file, which is null where no body came, or an empty one. The bodies lie in ``bodies/``, in files of any
number and size, each read whole and unchanged. Only the list, which is narrow, is ever
counted or sent to other tasks; a body is read once, where Spark reads its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.operators.joins import join_small_side

REQUESTS, BODIES = "requests", "bodies"
_FETCH = "geo_level string, geo_scope string, request_year int, fetched_at timestamp, http_status int"
INDICATOR_REQUEST = f"payload_id long, series string, dataset string, table_code string, line_code int, {_FETCH}"
PROFILE_REQUEST = f"payload_id long, dataset string, table_code string, variables string, {_FETCH}"


class MissingBody(FileNotFoundError):
    """A request names a file that is not there."""


def read_payload_files(spark: SparkSession, folder: str, request_schema: str) -> DataFrame:
    """One row per request in ``folder``, with its columns and its ``body``.

    Invalid UTF-8 reads as U+FFFD. A listed file that is missing or empty is an error, as its
    payload would otherwise count as a failed fetch; files that no request names are left out.
    """
    root = folder.rstrip("/")
    requests = spark.read.schema(f"{request_schema}, file string").option("mode", "FAILFAST").json(f"{root}/{REQUESTS}")
    columns = [c for c in requests.columns if c != "file"]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{root}/{BODIES}")
    named = files.select(F.element_at(F.split("path", "/"), -1).alias("file"))
    lost = requests.where("file is not null").select("file").join(named, "file", "left_anti").first()
    if lost:
        raise MissingBody(f"{root}/{BODIES} lacks {lost.file}, which a request names")
    bodies = files.select(F.element_at(F.split("path", "/"), -1).alias("file"), F.make_valid_utf8(F.col("content").cast("string")).alias("body"))
    fetched = join_small_side(bodies, requests.where("file is not null"), ["file"])
    return fetched.select(*columns, "body").unionByName(requests.where("file is null").select(*columns, F.lit(None).cast("string").alias("body")))
