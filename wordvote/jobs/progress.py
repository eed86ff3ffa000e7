"""Job progress tracking and logging."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

log = logging.getLogger("wordvote")


@dataclass
class Progress:
    """Tracks a run's completed stages and their durations in seconds."""

    finished: dict[str, float] = field(default_factory=dict)

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        """Time a stage and log its outcome. Exceptions are re-raised so that the run fails."""
        start_time = time.monotonic()
        try:
            yield
        except Exception:
            log.error(
                "stage %s failed; finished before it: %s", name, list(self.finished)
            )
            raise
        self.finished[name] = time.monotonic() - start_time
        log.info("stage %s finished in %.1f s", name, self.finished[name])
