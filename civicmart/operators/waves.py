"""Survey waves: responses of several election years in one table, under common names.

Each wave codes its columns differently. A wave's responses are renamed, stamped with their year and
stored as a part of their own, and so is its summary. Loading a wave again replaces that
part alone and leaves every other wave's data as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.operators.survey import survey_state_summary
from civicmart.schemas import CASE_ID, SURVEY_ITEMS
from civicmart.sinks.store import TableStore

RESPONSES_TABLE, SUMMARY_TABLE = "wave_responses", "wave_summary"


def names_in_wave(prefix: str, common: str = "v20") -> dict[str, str]:
    """The name of each common column in a wave whose codebook starts all names with ``prefix``."""
    return {name: prefix + name.removeprefix(common) for name in (CASE_ID, *SURVEY_ITEMS)}


def load_wave(store: TableStore, responses: DataFrame, year: int, names: dict[str, str]) -> None:
    """Store a wave's responses and state summary, in place of any earlier load of that wave.

    ``names`` gives the wave's name of each common column; one that the wave lacks is an error,
    and nothing is written.
    """
    missing = sorted(set(names.values()) - set(responses.columns))
    if missing:
        raise ValueError(f"the wave of {year} lacks these columns: {', '.join(missing)}")
    common = responses.select(*[F.col(own).alias(name) for name, own in names.items()])
    store.replace_part(RESPONSES_TABLE, str(year), common.withColumn("timeperiod", F.lit(year)))
    store.replace_part(SUMMARY_TABLE, str(year), survey_state_summary(common).withColumn("timeperiod", F.lit(year)))


def compare_waves(store: TableStore, earlier: int, later: int) -> DataFrame:
    """Each state's trust in two stored waves, and the change between the rounded figures."""
    measures = {"avg": "avg_trust_in_gov", "perct": "perct_trust_in_gov"}
    summary = store.read_parts(SUMMARY_TABLE).where(F.col("timeperiod").isin(earlier, later))
    names = {(year, short): f"{short}_trust_{year}" for year in (earlier, later) for short in measures}
    both = summary.groupBy("res_state").agg(*[F.max(F.when(F.col("timeperiod") == year, F.col(measures[short]))).alias(name) for (year, short), name in names.items()])
    return both.select("*", *[(F.col(names[later, short]) - F.col(names[earlier, short])).cast("decimal(4,2)").alias(f"{short}_change") for short in measures])
