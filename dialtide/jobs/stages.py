"""Named job stages, for logging durations and identifying where a job failed."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

log = logging.getLogger(__name__)


class StageFailedError(RuntimeError):
    """Raised when a job fails in ``stage``, with the original exception chained as the cause."""

    def __init__(self, stage: str):
        super().__init__(f"The job failed in the stage {stage!r}.")
        self.stage = stage


@contextmanager
def job_stage(name: str) -> Iterator[None]:
    """Log the block's duration and wrap its exceptions in :class:`StageFailedError`."""
    start_time = time.monotonic()
    try:
        yield
    except Exception as error:
        raise StageFailedError(name) from error
    log.info("%s took %.1f s", name, time.monotonic() - start_time)
