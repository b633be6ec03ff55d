"""Every writer's current score per metric, kept beside the history.

Reading current scores from the history means reducing all of it. This table holds the
newest row of every (metric, writer) pair in buckets of the pair, so that new scores can
be compared with it without a shuffle of the stored side.

Each state of the table is a folder of its own, named for the greatest history id that
it covers. Spark marks a folder when all of it is written; others are ignored. Rows that
reached the history after the newest state are added when the table is read, so it is
right even if a job stopped between its two writes. States are never changed, and all
but the newest may be removed.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from penscore.operators.history import latest_scores
from penscore.sources.stores import STORED_HISTORY_SCHEMA, FileSystem, HistoryStore, materialize

KEYS = ("metrics_id", "writer_id")


class CurrentScores:
    """The table of current scores that belongs to ``history``.

    ``buckets`` should keep one bucket's pairs within a task (about 80 bytes a pair).
    It may change from one state to the next.
    """

    def __init__(self, history: HistoryStore, path: str, buckets: int = 64):
        self.history, self.path, self.buckets = history, path.rstrip("/"), buckets
        self._fs = FileSystem(history.spark, self.path)

    def _newest(self) -> tuple[int, str | None]:
        """The greatest id that a complete state covers, and its folder."""
        done = [mark.rsplit("/", 1)[0] for mark in self._fs.matching(f"{self.path}/upto=*/_SUCCESS")]
        states = [(int(folder.rsplit("upto=", 1)[1].split(",")[0]), folder) for folder in done]
        return max(states, default=(0, None))

    def _table(self, folder: str, buckets: int) -> str:
        """The catalog's name for a state, which tells Spark how it is bucketed."""
        name = "current_scores_" + hashlib.sha256(folder.encode()).hexdigest()[:16]
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STORED_HISTORY_SCHEMA)
        self.history.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY ({', '.join(KEYS)}) "
            f"SORTED BY ({', '.join(KEYS)}) INTO {buckets} BUCKETS LOCATION '{folder}'"
        )
        return name

    def _state(self, folder: str) -> DataFrame:
        return self.history.spark.table(self._table(folder, int(folder.rsplit("buckets=", 1)[1].split(",")[0])))

    def read(self) -> DataFrame:
        """The history's row with the greatest id of every pair, with its ``as_of``."""
        upto, folder = self._newest()
        if folder is None:
            return latest_scores(self.history.read(with_as_of=True))
        later = self.history.read(with_as_of=True, after_id=upto)
        if later.isEmpty():
            return self._state(folder)
        return latest_scores(self._state(folder).unionByName(later))

    def max_id(self) -> int:
        """The greatest id of the history; only rows after the newest state are searched."""
        upto, folder = self._newest()
        later = self.history.read(after_id=upto) if folder else self.history.read()
        return max(upto, later.agg(F.max("id")).first()[0] or 0)

    def update(self) -> None:
        """Write a new state if the history has grown since the last one."""
        upto, greatest = self._newest(), self.max_id()
        if upto[1] is not None and greatest == upto[0]:
            return
        rows = materialize(self.read(), "current_scores")
        folder = f"{self.path}/upto={greatest},buckets={self.buckets},{uuid.uuid4().hex}"
        # One task per bucket, so that each bucket is one file.
        rows = rows.select(*STORED_HISTORY_SCHEMA.names).repartition(self.buckets, *KEYS)
        rows.write.insertInto(self._table(folder, self.buckets))
