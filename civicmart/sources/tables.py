"""Read the job's input tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from civicmart.schemas import CASE_ID, SURVEY_ITEMS
from civicmart.sources.payload_files import INDICATOR_REQUEST, PROFILE_REQUEST, read_payload_files
from civicmart.sources.survey_csv import read_survey_csv

INPUT_TABLES = (
    "geo_dim", "survey_responses", "indicator_payloads", "profile_payloads",
    "gdp_store", "rpp_store", "profile_store",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table: ``{base_dir}/{name}.parquet`` (a file or folder), else a
    Parquet folder ``{base_dir}/{name}``."""
    base = base_dir.rstrip("/")
    try:
        return spark.read.parquet(f"{base}/{name}.parquet")
    except AnalysisException:
        return spark.read.parquet(f"{base}/{name}")


@dataclass(frozen=True)
class Sources:
    """The raw inputs of one job run, as lazy DataFrames."""

    geo_dim: DataFrame
    survey_responses: DataFrame
    indicator_payloads: DataFrame
    profile_payloads: DataFrame
    gdp_store: DataFrame
    rpp_store: DataFrame
    profile_store: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str) -> "Sources":
        return cls(**{name: read_table(spark, base_dir, name) for name in INPUT_TABLES})

    @classmethod
    def from_files(cls, spark: SparkSession, base_dir: str, survey_csv: str, indicator_files: str, profile_files: str) -> "Sources":
        """The survey from CSV files and the payloads from folders of downloaded bodies; all other tables from ``base_dir``.

        A survey header that lacks a needed column, or has it twice, is an error here, before anything is written.
        """
        tables = {name: read_table(spark, base_dir, name) for name in ("geo_dim", "gdp_store", "rpp_store", "profile_store")}
        survey = read_survey_csv(spark, survey_csv, StructType([StructField(item, LongType()) for item in (CASE_ID, *SURVEY_ITEMS)]))
        return cls(survey_responses=survey, indicator_payloads=read_payload_files(spark, indicator_files, INDICATOR_REQUEST),
                   profile_payloads=read_payload_files(spark, profile_files, PROFILE_REQUEST), **tables)
