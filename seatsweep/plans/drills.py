"""Recovery drills: inject a failure at a real job's most critical step, then restart the job.

They verify on a deployment's own file system that an outage causes delay but no data loss.
"""

from __future__ import annotations

from collections.abc import Callable

from seatsweep.plans.loading import Progress


class _SimulatedFailure(Exception):
    """Raised to abort a running job and simulate an outage."""


def run_until(step: str, job: Callable[[Progress], object]) -> None:
    """Run a job with a progress callback that aborts it as soon as it reports ``step``."""

    def fail_at_step(reported_step: str) -> None:
        if reported_step == step:
            raise _SimulatedFailure

    try:
        job(fail_at_step)
    except _SimulatedFailure:
        return
    raise RuntimeError(f"The job ended without reaching {step!r}")
