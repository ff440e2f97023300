"""Event log of a job's runs, with each stage's attempts, counts and errors.

The log also serves as the checkpoint for restarts, so a stage that has succeeded isn't run twice.
"""

from __future__ import annotations

import json
import logging
import threading
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, when

from motorbook.errors import ConcurrentChangeError
from motorbook.files import Files, escape_glob
from motorbook.schemas import TOTAL
from motorbook.scratch import create_empty_df

log = logging.getLogger(__name__)

Counts = Mapping[str, int | Decimal]

EVENT_SCHEMA = (
    "run_id string, event_no int, stage string, attempt int, status string, "
    f"counts map<string,{TOTAL}>, message string, recorded_at timestamp"
)
RUN_LEVEL_STAGE = "run"


@dataclass(frozen=True)
class RunNotification:
    """Notification sent when a run ends."""

    run_id: str
    succeeded: bool
    message: str


def log_notice(notification: RunNotification) -> None:
    log.log(
        logging.INFO if notification.succeeded else logging.ERROR,
        "%s: %s",
        notification.run_id,
        notification.message,
    )


@dataclass(frozen=True)
class RunOptions:
    """Retry count and delay for failed stages, and the callback to invoke when a run ends."""

    retries: int = 1
    retry_seconds: float = 5.0
    notify: Callable[[RunNotification], None] = log_notice


class Run:
    """A single job run. Each event is written to its own JSON file, so a crash can't corrupt the log."""

    def __init__(self, files: Files, folder: str, options: RunOptions):
        self.id = folder.rpartition("/")[2]
        self._files = files
        self._folder = folder
        self._options = options
        self._recording = threading.Lock()
        file_names = files.names(folder, "[0-9]*.json")
        self._events = [
            json.loads(files.read_text(f"{folder}/{name}")) for name in file_names
        ]

    def outcome(self, stage: str) -> dict[str, int | Decimal] | None:
        """Return the stage's counts if it has succeeded, otherwise None."""
        for event in self._events:
            if (event["stage"], event["status"]) == (stage, "succeeded"):
                counts = event["counts"].items()
                return {
                    name: Decimal(value) if isinstance(value, str) else value
                    for name, value in counts
                }
        return None

    def stage(self, name: str, action: Callable[..., Counts], *args: object) -> Counts:
        """Run a stage unless it has already succeeded, and return its counts.

        The action is retried on failure, so it must be idempotent.
        """
        retries_left = self._options.retries
        while (counts := self.outcome(name)) is None:
            self.record(name, "started")
            try:
                counts = action(*args)
            except Exception as error:
                self.record(name, "failed", message=_format_error(error))
                if retries_left <= 0:
                    raise
                retries_left -= 1
                time.sleep(self._options.retry_seconds)
            else:
                self.record(name, "succeeded", counts)
        return counts

    def record(
        self,
        stage: str,
        status: str,
        counts: Counts | None = None,
        message: str | None = None,
    ) -> None:
        """Append an event to the log. A lock serializes writes from concurrent stages."""
        with self._recording:
            start_count = sum(
                (event["stage"], event["status"]) == (stage, "started")
                for event in self._events
            )
            event = {
                "run_id": self.id,
                "event_no": len(self._events) + 1,
                "stage": stage,
                "attempt": start_count + (status in ("started", "skipped")),
                "status": status,
                "counts": dict(counts or {}),
                "message": message,
                "recorded_at": datetime.now(timezone.utc).isoformat(),
            }
            event_json = json.dumps(event, default=str)
            if not self._files.create(
                f"{self._folder}/{event['event_no']:05d}.json", event_json
            ):
                raise ConcurrentChangeError(f"{self.id} is being run by someone else")
            self._events.append(json.loads(event_json))

    def finish(self, error: Exception | None = None) -> None:
        """Record the run's final status and send the notification."""
        statuses = [
            event["status"]
            for event in self._events
            if event["stage"] != RUN_LEVEL_STAGE
        ]
        summary = f"{statuses.count('succeeded')} stages succeeded, {statuses.count('failed')} attempts failed"
        message = f"{summary}; stopped by {_format_error(error)}" if error else summary
        self.record(
            RUN_LEVEL_STAGE, "failed" if error else "succeeded", message=message
        )
        self._options.notify(RunNotification(self.id, error is None, message))


class RunLog:
    """Log of all runs of one job, stored in a directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = Files(spark)

    @contextmanager
    def run(self, options: RunOptions, resume: bool = True) -> Iterator[Run]:
        """Resume the latest run if it didn't succeed and ``resume`` is set; otherwise start a new one."""
        run_count = self._files.sequence_length(self._folder)
        run = Run(self._files, self._folder(max(run_count - 1, 0)), options)
        if not resume or run.outcome(RUN_LEVEL_STAGE) is not None:
            run = Run(self._files, self._folder(run_count), options)
        run.record(RUN_LEVEL_STAGE, "started")
        try:
            yield run
        except Exception as error:
            run.finish(error)
            raise
        run.finish()

    def last_success(self) -> Run | None:
        """Return the latest run if it succeeded, otherwise None."""
        last_run = Run(
            self._files,
            self._folder(max(self._files.sequence_length(self._folder) - 1, 0)),
            RunOptions(),
        )
        return None if last_run.outcome(RUN_LEVEL_STAGE) is None else last_run

    def history(self) -> DataFrame:
        """Return all events across all runs."""
        if not self._files.exists(self.path):
            return create_empty_df(self.spark, EVENT_SCHEMA)
        return self.spark.read.json(
            escape_glob(self.path), EVENT_SCHEMA, recursiveFileLookup=True
        )

    def attempts(self) -> DataFrame:
        """Return one row per stage or run attempt, with its latest status."""
        events_by_attempt = self.history().groupBy("run_id", "stage", "attempt")
        return events_by_attempt.agg(
            *[
                max_by(name, "event_no").alias(name)
                for name in ("status", "counts", "message")
            ],
            F.min("recorded_at").alias("started_at"),
            F.max(when(col("status") != "started", col("recorded_at"))).alias(
                "ended_at"
            ),
        )

    def _folder(self, run_index: int) -> str:
        return f"{self.path}/run-{run_index + 1:06d}"


def _format_error(error: Exception) -> str:
    first_line = str(error).strip().partition("\n")[0]
    return f"{type(error).__name__}: {first_line}"
