"""Audit logging, with one row per step of every job attempt."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime

from cardwarden.functions.clock import utc_now
from cardwarden.sources.warehouse import Warehouse
from cardwarden.tables import Table

AUDIT_LOG = Table(
    "audit_log",
    "batch_date date, attempt int, step_no int, process_name string, status string, "
    "start_time timestamp_ntz, end_time timestamp_ntz, error string",
)

_log = logging.getLogger(__name__)


class RunAttempt:
    """Logs the next attempt for a business date, preserving the rows of earlier attempts. Timestamps are in UTC."""

    def __init__(self, warehouse: Warehouse, batch_date: date):
        self._warehouse = warehouse
        self._batch_date = batch_date
        self._steps_begun = 0
        self._last_reading = datetime.min
        parsed_ids = (load_id.split("_") for load_id in warehouse.loads(AUDIT_LOG))
        self.number = 1 + max(
            (
                int(attempt)
                for day, attempt, _ in parsed_ids
                if day == batch_date.isoformat()
            ),
            default=0,
        )

    @contextmanager
    def step(self, name: str) -> Iterator[None]:
        """Time the enclosed block and log its status on exit. Exceptions are logged and re-raised."""
        self._steps_begun += 1
        start_time = self._now()
        try:
            yield
        except BaseException as error:
            self._record(name, start_time, f"{type(error).__name__}: {error}")
            raise
        self._record(name, start_time, None)

    def _now(self) -> datetime:
        """Return the wall-clock time, clamped to never decrease so that steps stay ordered if the clock is set back."""
        self._last_reading = max(self._last_reading, utc_now())
        return self._last_reading

    def _record(self, name: str, start_time: datetime, error: str | None) -> None:
        end_time = self._now()
        status = "failed" if error else "success"
        _log.info(
            "%s, attempt %d, %s: %s after %s",
            self._batch_date,
            self.number,
            name,
            status,
            end_time - start_time,
        )
        record = (
            self._batch_date,
            self.number,
            self._steps_begun,
            name,
            status,
            start_time,
            end_time,
            error,
        )
        load_id = f"{self._batch_date}_{self.number:04}_{self._steps_begun}"
        self._warehouse.publish_records(AUDIT_LOG, load_id, [record])
