"""Plan and track runs of the daily job, including each run's input files and load timestamp."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from cardwarden.functions.clock import SECOND
from cardwarden.operators.relational import collect_batch_dates
from cardwarden.sources.inbox import TERMINAL_FEED, Feed, FeedFile, find_missing_feeds
from cardwarden.sources.warehouse import Warehouse
from cardwarden.tables import Table

# A file is late if an earlier run already loaded the same or a later batch date.
CLAIMED_FILES = Table(
    "claimed_files",
    "file_path string, size_bytes bigint, batch_date date, late boolean",
)
FINISHED_RUNS = Table(
    "finished_runs", "run_date date, run_time timestamp_ntz, archived_files bigint"
)


@dataclass(frozen=True)
class Run:
    """A single run of the daily job.

    ``day`` is the date the run is logged under. ``latest_loaded`` is the latest batch date loaded by earlier runs.
    """

    day: date
    time: datetime
    files: Sequence[FeedFile]
    latest_loaded: date | None

    @property
    def load_id(self) -> str:
        return f"{self.day}_at_{self.time.isoformat().replace(':', '_')}"

    @property
    def dates(self) -> list[date]:
        return sorted({file.batch_date for file in self.files})

    @property
    def snapshot_date(self) -> date:
        """The latest batch date so far. Terminal history only moves forward, so older snapshots cannot be applied."""
        return max(self.dates[-1], self.latest_loaded or date.min)

    def files_of(self, feed: Feed) -> list[FeedFile]:
        """Return the feed's loadable files, excluding superseded terminal snapshots."""
        min_batch_date = self.snapshot_date if feed == TERMINAL_FEED else date.min
        return [
            file
            for file in self.files
            if file.feed == feed and file.batch_date >= min_batch_date
        ]


class RunTracker:
    """Track the runs of a warehouse. A run starts when its files are claimed and finishes when they are archived."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._claims = warehouse.loads(CLAIMED_FILES)
        self.loaded_dates = set(
            collect_batch_dates(warehouse.read(CLAIMED_FILES)) if self._claims else ()
        )

    def due(self, pending_files: Sequence[FeedFile]) -> list[FeedFile]:
        """Return the pending files whose batch date has all three feeds, either pending or from earlier runs."""
        new_dates = {file.batch_date for file in pending_files} - self.loaded_dates
        incomplete_dates = {
            batch_date
            for batch_date in new_dates
            if find_missing_feeds(pending_files, batch_date)
        }
        return [
            file for file in pending_files if file.batch_date not in incomplete_dates
        ]

    def plan(
        self, run_date: date, run_time: datetime, files: Sequence[FeedFile]
    ) -> Run:
        """Plan the next run, advancing its time if needed to be at least one second after the previous run's."""
        min_run_time = (
            _parse_load_id(self._claims[-1])[1] + SECOND if self._claims else run_time
        )
        return Run(
            run_date,
            max(run_time, min_run_time),
            files,
            max(self.loaded_dates, default=None),
        )

    def plan_by_date(
        self, pending_files: Sequence[FeedFile], clock: Callable[[date], datetime]
    ) -> Iterator[Run]:
        """Yield one run per batch date with due files, in date order. Each run is planned lazily."""
        due_files = self.due(pending_files)
        for batch_date in sorted({file.batch_date for file in due_files}):
            yield self.plan(
                batch_date,
                clock(batch_date),
                [file for file in due_files if file.batch_date == batch_date],
            )

    def unfinished(self) -> Run | None:
        if not self._claims or self.warehouse.has(FINISHED_RUNS, self._claims[-1]):
            return None
        claimed_rows = (
            self.warehouse.read_load(CLAIMED_FILES, self._claims[-1])
            .select(*FeedFile._fields)
            .collect()
        )
        previous_dates = collect_batch_dates(
            self.warehouse.read(CLAIMED_FILES, before=self._claims[-1])
        )
        return Run(
            *_parse_load_id(self._claims[-1]),
            [FeedFile(*row) for row in claimed_rows],
            max(previous_dates, default=None),
        )

    def claim(self, run: Run) -> None:
        latest_loaded = run.latest_loaded
        records = [
            (*file, latest_loaded is not None and file.batch_date <= latest_loaded)
            for file in run.files
        ]
        self.warehouse.publish_records(CLAIMED_FILES, run.load_id, records)
        self._claims = self.warehouse.loads(CLAIMED_FILES)
        self.loaded_dates.update(run.dates)

    def finish(self, run: Run, archived_file_count: int) -> None:
        self.warehouse.publish_records(
            FINISHED_RUNS, run.load_id, [(run.day, run.time, archived_file_count)]
        )


def _parse_load_id(load_id: str) -> tuple[date, datetime]:
    date_str, _, time_str = load_id.partition("_at_")
    return date.fromisoformat(date_str), datetime.fromisoformat(
        time_str.replace("_", ":")
    )
