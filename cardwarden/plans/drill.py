"""Fault injection for the daily job, to show that a restart neither loses nor duplicates data."""

from __future__ import annotations

from contextlib import suppress
from datetime import date

from cardwarden.plans.daily import DailyJob


class SimulatedFailure(Exception):
    """Raised deliberately to simulate a step failure."""


def run_with_injected_failure(
    job: DailyJob, failing_step: str = "update_hist_terminals"
) -> date | None:
    """Run all due dates, failing the last one once in ``failing_step`` and restarting it. Return the restarted date."""

    def inject_failure(step: str) -> None:
        if step == failing_step:
            raise SimulatedFailure(f"stopped in {step} as a drill")

    due_dates = job.due_dates()
    for batch_date in due_dates:
        if batch_date == due_dates[-1]:
            with suppress(SimulatedFailure):
                job.run(batch_date, on_step=inject_failure)
        job.run(batch_date)
    return max(due_dates, default=None)
