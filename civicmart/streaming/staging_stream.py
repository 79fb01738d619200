"""Payloads staged as they land.

Each micro-batch runs the batch staging rules on the payloads it holds:
new keys are appended, invalid records quarantined.  Because payloads
arrive in fetch order and staging never overwrites a stored key, the
staged tables end up exactly as one batch load over all payloads, whatever
the micro-batch sizes; a replayed micro-batch after a restart appends
nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from civicmart.operators.staging import stage_indicator_series, stage_profile
from civicmart.sinks.store import TableStore


def run_indicator_staging(payloads: DataFrame, store: TableStore, checkpoint: str,
                          tables: dict[str, str], initial: dict[str, DataFrame] | None = None,
                          trigger: dict | None = None):
    """Stage each series in ``tables`` (series -> table name) from a payload stream."""
    initial = initial or {}
    for series, name in tables.items():
        stage_indicator_series(store, name, payloads.sparkSession.createDataFrame([], payloads.schema),
                               series, initial=initial.get(series))

    def load(batch: DataFrame, batch_id: int) -> None:
        for series, name in tables.items():
            stage_indicator_series(store, name, batch, series)

    writer = payloads.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def run_profile_staging(payloads: DataFrame, store: TableStore, checkpoint: str, table: str,
                        initial: DataFrame | None = None, trigger: dict | None = None):
    """Stage profile rows from a payload stream into ``table``."""
    stage_profile(store, table, payloads.sparkSession.createDataFrame([], payloads.schema), initial=initial)

    def load(batch: DataFrame, batch_id: int) -> None:
        stage_profile(store, table, batch)

    writer = payloads.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
