"""Ingest raw messages as typed plays and quarantine the invalid ones."""

from pyspark.sql import DataFrame, SparkSession

from playtally.functions.time import ARRIVAL_MS, utc_date
from playtally.operators.ingest import (
    MESSAGE_KEY,
    PLAY_COLUMNS,
    REJECT_COLUMNS,
    REPAIRABLE_CONDITION,
    parse_and_validate_messages,
    rejected,
    repaired,
    drop_valid_payloads,
)
from playtally.sources.scratch import materialize, temporary_scratch
from playtally.sources.stores import BatchLog

_SCHEMA = """partition_id BIGINT, msg_offset BIGINT, arrived_at TIMESTAMP,
    song_id STRING, user_id STRING, ts_ms BIGINT, song_name STRING, artist STRING,
    reason STRING, missing_fields STRING, payload STRING, repaired STRING,
    arrival_date DATE, status STRING"""
_ARRIVAL_DATE = f"{utc_date(ARRIVAL_MS)} AS arrival_date"


class IngestedMessages:
    """Plays and quarantined messages, partitioned by UTC arrival date and then by ``status``.

    Both come from a single parse and are committed atomically, so every loaded message is always
    in exactly one of them. Previously ingested messages are skipped before parsing.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._log = BatchLog(spark, path, _SCHEMA, ["arrival_date", "status"])

    def load(self, messages: DataFrame, strict: bool = False) -> None:
        """Ingest new messages. With ``strict``, any rejected message fails the whole load."""
        self._append(self._sort_out(messages, strict), self._quarantine_from())

    def validate(self, messages: DataFrame, strict: bool = False) -> None:
        """Validate messages as :meth:`load` does, but write only the quarantined rows."""
        rejects = self._sort_out(messages, strict).filter("reason IS NOT NULL")
        self._append(rejects, self._quarantine_from())

    def recover(self, songs: DataFrame) -> None:
        """Recover quarantined messages that identify their song, using labels from ``songs``.

        The recovered plays and the unrepairable messages are committed in a single batch, which
        supersedes the quarantine of all earlier batches.
        """
        with temporary_scratch(songs.sparkSession):
            messages = self.quarantine().select(*MESSAGE_KEY, "arrived_at", "payload")
            parsed = materialize(parse_and_validate_messages(messages), "rejects")
            if not parsed.filter(REPAIRABLE_CONDITION).isEmpty():
                unrepairable = rejected(parsed.filter(f"NOT ({REPAIRABLE_CONDITION})"))
                batch = repaired(parsed, songs).unionByName(
                    unrepairable, allowMissingColumns=True
                )
                self._append(batch, quarantine_from=self._log.next_number())
        self._log.hide("status=quarantined", before=self._quarantine_from())

    def plays(self) -> DataFrame:
        """Return all accepted plays. Only recovered plays can lack a user id or a label."""
        return self._log.read().filter("status = 'accepted'").selectExpr(*PLAY_COLUMNS)

    def recovered(self) -> DataFrame:
        """Return plays recovered from quarantine. ``repaired`` lists the repaired fields."""
        recovered_plays = self._log.read().filter(
            "status = 'accepted' AND repaired IS NOT NULL"
        )
        return recovered_plays.selectExpr(*PLAY_COLUMNS, "repaired")

    def quarantine(self) -> DataFrame:
        current = self._log.read_from(self._quarantine_from())
        return current.filter("status = 'quarantined'").selectExpr(*REJECT_COLUMNS)

    def _quarantine_from(self) -> int:
        return self._log.note().get("quarantine_from", 0)

    def _append(self, batch: DataFrame, quarantine_from: int) -> None:
        status_expr = "if(reason IS NULL, 'accepted', 'quarantined') AS status"
        batch = batch.selectExpr("*", _ARRIVAL_DATE, status_expr)
        self._log.append(
            self._log.next_number(), batch, quarantine_from=quarantine_from
        )

    def _sort_out(self, messages: DataFrame, strict: bool) -> DataFrame:
        if self._log.has(0):
            existing = self._log.read_dates_of(messages.selectExpr(_ARRIVAL_DATE))
            messages = messages.join(existing, list(MESSAGE_KEY), "left_anti")
        parsed = drop_valid_payloads(parse_and_validate_messages(messages, strict))
        return parsed.selectExpr("*", "string(NULL) AS repaired")
