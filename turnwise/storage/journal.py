"""A journal of completed steps that lets an interrupted job resume."""

import logging
import threading
from collections.abc import Callable, Iterable
from typing import NamedTuple

from turnwise.sources.schemas import INT, TEXT, struct_schema
from turnwise.storage.warehouse import Warehouse

TABLE = "finished_steps"

_log = logging.getLogger(__name__)


class Step(NamedTuple):
    """A write to one target table for one batch (a nightly load or an API run)."""

    batch: str
    target: str


class JobStopped(Exception):
    """Raised when a job is asked to stop, leaving the remaining steps for its next run."""


class Journal:
    """Tracks completed steps so that they are skipped after a restart.

    Each completed step is stored as an empty partition of ``finished_steps``: adding one is a
    single catalog operation that needs no Spark job. Without a warehouse, nothing is persisted.
    ``should_stop`` is called before each step, e.g. to check whether a deadline has passed.
    """

    def __init__(
        self,
        warehouse: Warehouse | None = None,
        should_stop: Callable[[Step], bool] | None = None,
    ):
        self._warehouse = warehouse
        self._should_stop = should_stop
        self._lock = threading.Lock()
        self._finished: dict[Step, int] = {}
        if warehouse:
            schema = struct_schema(remark=TEXT, batch=TEXT, target=TEXT, sequence=INT)
            warehouse.prepare(TABLE, schema, ["batch", "target", "sequence"])
            for entry in sorted(
                warehouse.partitions(TABLE), key=lambda e: int(e["sequence"])
            ):
                self._finished[Step(entry["batch"], entry["target"])] = int(
                    entry["sequence"]
                )

    def is_finished(self, step: Step, after: Iterable[Step] = ()) -> bool:
        """Return whether ``step`` completed later than all the upstream steps in ``after``."""
        sequence = self._finished.get(step)
        if sequence is None:
            return False
        return all(
            self._finished.get(upstream, sequence) < sequence for upstream in after
        )

    def perform(
        self, step: Step, action: Callable[[], object], after: Iterable[Step] = ()
    ) -> None:
        """Run ``action`` and record the step, unless it has already completed."""
        if not self.is_finished(step, after):
            self.perform_together([step], action)

    def perform_together(
        self, steps: Iterable[Step], action: Callable[[], object]
    ) -> None:
        """Run a single action that covers several steps and record them all as completed."""
        steps = list(steps)
        for step in steps:
            if self._should_stop and self._should_stop(step):
                raise JobStopped(
                    f"stopped before writing {step.target} for {step.batch}"
                )
        action()
        for step in steps:
            self._record(step)

    def _record(self, step: Step) -> None:
        with self._lock:
            sequence = max(self._finished.values(), default=0) + 1
            if self._warehouse:
                self._warehouse.add_partition(
                    TABLE, {**step._asdict(), "sequence": sequence}
                )
            self._finished[step] = sequence
        _log.info("wrote %s for %s", step.target, step.batch)
