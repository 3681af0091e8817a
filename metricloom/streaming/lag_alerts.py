"""Alert once for every delivered document version that is not indexed in time.

Deliveries and the index log are read as one stream.  Keyed state holds for each
version when it arrived and when it was first indexed, so neither the order in
which the two streams are read nor replays matter, however late a row is.  A
version that no row mentions again is woken when its time is up.

Versions with neighbouring numbers share an entry of the state, because calling
Python for an entry takes far longer than judging a version.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from metricloom.operators import kb
from metricloom.runtime import path_exists
from metricloom.streaming.kb_stream import DEFAULT_TARGET_LAG

EPOCH = dt.datetime(1970, 1, 1)
EVENT = "change_id long, doc_id string, arrived long, late boolean, turn int"
STATE = "versions array<struct<change_id long, doc_id string, arrived long, indexed long, late boolean, turn int>>"
# Versions that share an entry, as a power of two.
SHARED_BITS = 6


def _micros(moment: str) -> Column:
    """Microseconds since 1970 of a timestamp without time zone, which is taken as UTC."""
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col(moment))


def _values(column: pd.Series) -> list:
    """The values of a column with None for missing ones; pandas has whole numbers as floats beside those."""
    return [None if pd.isna(v) else int(v) if isinstance(v, float) else v for v in column.tolist()]


def _least(*values: int | str | None) -> int | str | None:
    return min((v for v in values if v is not None), default=None)


def late_versions(
    deliveries: DataFrame, index_log: DataFrame, target_lag: dt.timedelta = DEFAULT_TARGET_LAG, ended: bool = False
) -> DataFrame:
    """A row for each version that turns out late, and one for each that turns out to be in time after all.

    ``deliveries`` has ``change_id, doc_id, arrived_at``, ``index_log`` has
    ``change_id, indexed_at``.  A version is late once ``target_lag`` is over and
    no entry read so far is within it; an entry exactly at its end is in time.
    An entry that was in time but is read after the alert takes it back; an entry
    that was late does not.  ``turn`` numbers the rows of a version.  With
    ``ended`` the time of every version counts as over.
    """
    lag = target_lag // dt.timedelta(microseconds=1)
    none = F.lit(None)
    arrived = deliveries.select("change_id", "doc_id", _micros("arrived_at").alias("arrived"), none.cast("long").alias("indexed"))
    entries = index_log.select("change_id", none.cast("string").alias("doc_id"), none.cast("long").alias("arrived"), _micros("indexed_at").alias("indexed"))

    def judge(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        versions = {change_id: tuple(known) for change_id, *known in (state.get[0] if state.exists else ())}
        for part in parts:
            for change_id, *row in zip(*(_values(part[c]) for c in ("change_id", "doc_id", "arrived", "indexed"))):
                *known, late, turn = versions.get(change_id, (None, None, None, False, 0))
                # The first arrival and the first entry count, so replays change nothing.
                versions[change_id] = (*map(_least, known, row), late, turn)
        changed, waits = [], []
        for change_id, (doc_id, arrived, indexed, late, turn) in versions.items():
            now_late = False
            if arrived is not None and (indexed is None or indexed > arrived + lag):
                left = 0 if ended else (arrived + lag) // 1000 + 1 - state.getCurrentProcessingTimeMs()
                now_late = left <= 0
                if not now_late:
                    waits.append(left)
            if now_late != late:
                versions[change_id] = (doc_id, arrived, indexed, now_late, turn + 1)
                changed.append((change_id, doc_id, arrived, now_late, turn + 1))
        if waits:
            state.setTimeoutDuration(min(waits))
        state.update(([(change_id, *known) for change_id, known in versions.items()],))
        if changed:
            yield pd.DataFrame(changed, columns=["change_id", "doc_id", "arrived", "late", "turn"])

    timeout = GroupStateTimeout.NoTimeout if ended else GroupStateTimeout.ProcessingTimeTimeout
    events = arrived.unionByName(entries).withColumn("shared", F.shiftright("change_id", SHARED_BITS))
    return events.groupBy("shared").applyInPandasWithState(judge, EVENT, STATE, "append", timeout)


class LagAlerts:
    """Alerts for late versions, stored as Parquet at ``path`` by a stream."""

    def __init__(self, spark: SparkSession, path: str, target_lag: dt.timedelta = DEFAULT_TARGET_LAG):
        self.spark = spark
        self.path = path
        self.target_lag = target_lag

    def watch(
        self, changes: DataFrame, index_log: DataFrame, checkpoint: str, trigger: dict | None = None, ended: bool = False
    ) -> StreamingQuery:
        """Watch streamed ``changes`` and ``index_log``; versions that may not be applied raise no alert.

        Alerts are raised by wall clock, by default looked at every minute.  Pass
        ``ended`` with an ``availableNow`` trigger for streams that are complete.
        The sink writes every micro-batch once, also after a restart.
        """
        found = late_versions(changes.where(kb.is_valid_version()), index_log, self.target_lag, ended)
        writer = found.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
        return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start(self.path)

    def alerts(self) -> DataFrame:
        """``change_id, doc_id, arrived_at, due_at`` of the versions that are late by all that was read."""
        if not path_exists(self.spark, self.path):
            found = self.spark.createDataFrame([], EVENT)
        else:
            found = self.spark.read.schema(EVENT).parquet(self.path)
        last = found.groupBy("change_id").agg(F.max_by(F.struct("doc_id", "arrived", "late"), "turn").alias("last"))
        epoch = F.lit(EPOCH).cast("timestamp_ntz")
        at = lambda micros: F.timestamp_add("MICROSECOND", micros, epoch)
        lag = self.target_lag // dt.timedelta(microseconds=1)
        return last.where("last.late").select(
            "change_id",
            "last.doc_id",
            at(F.col("last.arrived")).alias("arrived_at"),
            at(F.col("last.arrived") + lag).alias("due_at"),
        )
