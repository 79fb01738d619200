"""Survey deliveries as a stream.

``run_state_summary`` keeps the per-state trust summary current: a streaming
aggregate holds the per-state partial sums in the checkpointed state store
(no watermark, so late interviews always count), and each micro-batch
replaces the stored summary with the rounded figures.  A restart resumes
from the checkpoint, so no delivery is counted twice or lost.

``run_daily_interviews`` counts interviews per state and UTC day.  A row
delivered more than ``allowed_days`` after the end of its interview day is
ignored; exact repeated rows (same SHA-256 fingerprint of all columns) count
once.  The watermark follows the delivery time, which bounds the state and which
no wrong interview date can move.  Counts are merged into the stored table after every
micro-batch, and days for which no counted row can arrive any more are then emitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.operators.survey import row_fingerprint, eligible_responses, summary_from_partials, trust_partials
from civicmart.schemas import STATE
from civicmart.sinks.store import TableStore

SUMMARY_TABLE = "survey_summary"
DAILY_TABLE = "daily_interviews"
CLOSED_DAILY_TABLE = "daily_interviews_closed"


def run_state_summary(deliveries: DataFrame, store: TableStore, checkpoint: str,
                      trigger: dict | None = None):
    """Start the summary stream; returns the StreamingQuery."""
    partials = trust_partials(eligible_responses(deliveries))

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.replace(SUMMARY_TABLE, summary_from_partials(batch))

    writer = (partials.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def late_row(allowed_days: int = 3):
    """True when a row arrived more than allowed_days after its interview day ended."""
    day_end = F.date_add(F.to_date("interview_ts"), 1).cast("timestamp")
    return F.col("batch_ts") > day_end + F.expr(f"INTERVAL {allowed_days} DAYS")


def daily_counts(store: TableStore) -> DataFrame:
    """Interviews counted so far per state and day, days not yet closed included."""
    return store.read(DAILY_TABLE).where("n > 0").select("res_state", "interview_day", "n")


def _emit_closed_days(store: TableStore, allowed_days: int) -> None:
    """Append the final counts of days that a delivery has closed and that were not emitted before."""
    current = store.read(DAILY_TABLE)
    newest = current.agg(F.max("last_batch")).first()[0]
    end = F.date_add("interview_day", allowed_days + 1).cast("timestamp")
    closed = current.where((F.lit(newest) > end) & (F.col("n") > 0)).select("res_state", "interview_day", "n")
    emitted = store.read(CLOSED_DAILY_TABLE).select("interview_day").distinct()
    new = closed.join(emitted, "interview_day", "left_anti").select("res_state", "interview_day", "n")
    if not new.isEmpty():
        store.append(CLOSED_DAILY_TABLE, new)


def run_daily_interviews(deliveries: DataFrame, store: TableStore, checkpoint: str,
                         allowed_days: int = 3, trigger: dict | None = None):
    """Start the daily counts; returns the StreamingQuery.

    ``daily_interviews`` holds the current count of every day (see ``daily_counts``). A day is
    closed once any row, also a late one, has been delivered more than ``allowed_days`` after its
    end. Its counts are then final and go to ``daily_interviews_closed`` once, in one write per
    micro-batch. A batch that is repeated after a stop finds what it already did.
    """
    # Exact copies are recognised by a SHA-256 fingerprint of the whole row,
    # so the deduplication state holds a few bytes per row, not the open text.
    rows = deliveries.select(STATE, "interview_ts", "batch_ts", row_fingerprint(deliveries).alias("_row")) \
        .withWatermark("batch_ts", f"{allowed_days + 1} days").dropDuplicates(["_row", "batch_ts"])
    counts = rows.groupBy(F.col(STATE).alias("res_state"), F.to_date("interview_ts").alias("interview_day")) \
        .agg(F.count_if(~late_row(allowed_days)).alias("n"), F.max("batch_ts").alias("last_batch"))
    for name, extra in ((DAILY_TABLE, ", last_batch timestamp"), (CLOSED_DAILY_TABLE, "")):
        store.create_if_absent(name, deliveries.sparkSession.createDataFrame([], f"res_state bigint, interview_day date, n bigint{extra}").schema)

    def merge(batch: DataFrame, batch_id: int) -> None:
        current = store.read(DAILY_TABLE)
        kept = current.join(batch.select("res_state", "interview_day"),
                            current["res_state"].eqNullSafe(batch["res_state"])
                            & (current["interview_day"] == batch["interview_day"]), "left_anti")
        store.replace(DAILY_TABLE, kept.unionByName(batch.select(current.columns)))
        _emit_closed_days(store, allowed_days)

    return (counts.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint).foreachBatch(merge)
            .trigger(**(trigger or {"availableNow": True})).start())
