"""Deduplication, late-data and sessionization jobs for typed plays streamed in ``seq`` order."""

from pyspark.sql import DataFrame, SparkSession

from playtally.config import HOUR_MS, HOURLY, SESSION_GAP_MS, ChartSpec
from playtally.functions.time import floor_to, utc_date
from playtally.operators.grouping import aggregate
from playtally.operators.joins import lookup_join
from playtally.operators.lateness import late_plays
from playtally.operators.sequences import (
    merge_session_fragments,
    to_session_fragments,
    summarize_sessions,
)
from playtally.operators.windows import LABEL_EXPR, filter_countable_plays
from playtally.sources.scratch import materialize
from playtally.sources.stores import BatchLog, VersionedTable
from playtally.streaming.job import MicroBatchJob, advance_high_water_mark

_PLAY_SCHEMA = "seq BIGINT, song_id STRING, user_id STRING, ts_ms BIGINT"


class DedupStream(MicroBatchJob):
    """Appends the first occurrence of each play to ``clean``, however late its duplicates arrive.

    The deduplication key is song, listener and event time; plays with a null in the key are always
    kept. Keys are stored in ``seen``, partitioned by event hour. Each micro-batch reads only the
    partitions it touches and shuffles only the keys that match one of its event times.
    """

    _IDENTITY = ("ts_ms", "song_id", "user_id")
    _UNMATCHABLE = "song_id IS NULL OR user_id IS NULL OR ts_ms IS NULL"

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        schema = f"{_PLAY_SCHEMA}, song_name STRING, artist STRING, play_date DATE"
        self._clean = BatchLog(spark, self.folder / "clean", schema, ["play_date"])
        key_schema = "ts_ms BIGINT, song_id STRING, user_id STRING, hour_ms BIGINT"
        self._seen = VersionedTable(
            spark, self.folder / "seen", key_schema, ["hour_ms"]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self._seen.has(batch_id):
            return
        hour_expr = f"{floor_to('ts_ms', HOUR_MS)} AS hour_ms"
        dedup_keys = [*self._IDENTITY, f"if({self._UNMATCHABLE}, seq, NULL)"]
        deduped = aggregate(batch, dedup_keys, f"min({LABEL_EXPR}) AS first")
        deduped = deduped.selectExpr(
            *self._IDENTITY, "first.*", f"{utc_date('ts_ms')} AS play_date"
        )
        if batch_id > 0:
            play_times = materialize(
                batch.selectExpr("ts_ms", hour_expr).distinct(), "play-times"
            )
            seen_keys = self._seen.read_dates_of(play_times).join(
                play_times, "ts_ms", "left_semi"
            )
            keyed_plays = deduped.filter(f"NOT ({self._UNMATCHABLE})")
            new_plays = keyed_plays.join(seen_keys, list(self._IDENTITY), "left_anti")
            deduped = new_plays.unionByName(deduped.filter(self._UNMATCHABLE))
        self._clean.append(batch_id, deduped)
        committed = self._clean.read(batch_id).filter(f"NOT ({self._UNMATCHABLE})")
        self._seen.extend(
            committed.selectExpr(*self._IDENTITY, hour_expr), lambda df: df, batch_id
        )

    def output(self) -> DataFrame:
        return self._clean.read().drop("play_date")


class LatePlayStream(MicroBatchJob):
    """Appends every play that misses a window to ``late``, instead of dropping it silently.

    The watermark advances per play rather than per micro-batch, so the result does not depend
    on batch boundaries. The high-water mark is saved with each output batch.
    """

    reads = ("seq", "song_id", "user_id", "ts_ms")

    def __init__(
        self, spark: SparkSession, job_dir: str, spec: ChartSpec = HOURLY
    ) -> None:
        super().__init__(spark, job_dir, spec)
        schema = f"{_PLAY_SCHEMA}, watermark_ms BIGINT, windows_missed BIGINT"
        self._late = BatchLog(spark, self.folder / "late", schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self._late.has(batch_id):
            return
        prev_max_ms = self._late.note(batch_id - 1).get("high_water_ms")
        max_ms = advance_high_water_mark(
            filter_countable_plays(batch), "ts_ms", prev_max_ms
        )
        self._late.append(
            batch_id, late_plays(batch, self.spec, prev_max_ms), high_water_ms=max_ms
        )

    def output(self) -> DataFrame:
        return self._late.read()


class SessionStream(MicroBatchJob):
    """Appends each listening session to ``sessions`` once no further play can extend it.

    Open sessions are stored as one row per session and song, so a shared account's unbounded
    session is spread across tasks instead of causing skew. Late plays can still join or extend an
    open session. A play goes to ``late`` only if it could affect a published session, meaning it is
    at most ``gap_ms`` after the end of the listener's last one, as tracked in ``ends``.
    """

    reads = ("song_id", "user_id", "ts_ms")

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        spec: ChartSpec = HOURLY,
        gap_ms: int = SESSION_GAP_MS,
    ) -> None:
        super().__init__(spark, job_dir, spec, gap_ms=gap_ms)
        self._gap_ms = gap_ms
        span_schema = "first_ms BIGINT, last_ms BIGINT, play_count BIGINT"
        fragment_schema = f"user_id STRING, song_id STRING, {span_schema}"
        self._open = VersionedTable(spark, self.folder / "open", fragment_schema)
        self._sessions = BatchLog(
            spark,
            self.folder / "sessions",
            f"user_id STRING, {span_schema}, song_count BIGINT",
        )
        self.late = BatchLog(spark, self.folder / "late", fragment_schema)
        self._ends = VersionedTable(
            spark, self.folder / "ends", "user_id STRING, end_ms BIGINT"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self._open.has(batch_id):
            return
        fragments = to_session_fragments(batch)
        prev_max_ms = self._open.note().get("high_water_ms")
        max_ms = advance_high_water_mark(fragments, "last_ms", prev_max_ms)
        if max_ms is None:
            return
        if prev_max_ms is not None:
            self.late.append(
                batch_id, self._too_late(fragments, prev_max_ms - self.spec.delay_ms)
            )
            # Use the committed late rows, since ``ends`` may already have advanced on a replay.
            fragments = fragments.join(
                self.late.read(batch_id), fragments.columns, "left_anti"
            )
            fragments = fragments.unionByName(self._open.read())

        merged = materialize(
            merge_session_fragments(fragments, self._gap_ms), "sessions"
        )
        is_closed = f"last_ms <= {max_ms - self.spec.delay_ms - self._gap_ms}"
        self._sessions.append(batch_id, summarize_sessions(merged.filter(is_closed)))
        if not self._ends.has(batch_id):
            session_ends = self._sessions.read(batch_id).selectExpr(
                "user_id", "last_ms AS end_ms"
            )
            self._ends.extend(session_ends, _get_latest_session_ends, batch_id)
        self._open.replace(
            merged.filter(f"NOT {is_closed}"), batch_id, high_water_ms=max_ms
        )

    def _too_late(self, fragments: DataFrame, watermark_ms: int) -> DataFrame:
        candidates = fragments.filter(f"first_ms <= {watermark_ms}")
        listeners = materialize(
            candidates.select("user_id").distinct(), "late-listeners"
        )
        ends = _get_latest_session_ends(
            self._ends.read().join(listeners, "user_id", "left_semi")
        )
        joined = lookup_join(
            candidates,
            materialize(ends, "session-ends"),
            "user_id",
            "song_id, first_ms",
        )
        return joined.filter(f"first_ms <= end_ms + {self._gap_ms}")

    def output(self) -> DataFrame:
        return self._sessions.read()


def _get_latest_session_ends(ends: DataFrame) -> DataFrame:
    return aggregate(ends, ["user_id"], "max(end_ms) AS end_ms")
