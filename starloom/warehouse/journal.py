"""A durable log of a warehouse's batches and their completed steps."""

import logging
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from starloom.sources import files

_FINISHED = "finished"
_LABEL_PATTERN = re.compile(r"[\w.-]+", re.ASCII)

log = logging.getLogger(__name__)


class BatchConflict(RuntimeError):
    """Raised when a batch cannot start because another is incomplete or its label belongs to a different job."""


def checked_label(label: str) -> str:
    """Validate that a batch label is safe to use in a file name, and return it."""
    if not _LABEL_PATTERN.fullmatch(label):
        raise ValueError(
            f"a label has only letters, digits, '_', '.' and '-': {label!r}"
        )
    return label


@dataclass(frozen=True)
class Journal:
    """An event log of empty marker files: `<batch>.<step>` per completed step, `<batch>.<name>=<value>` per stored value."""

    spark: SparkSession
    path: str

    def begin(self, label: str, job: str = "load") -> int:
        """Start or resume the batch with this label (e.g. a date) and return its number. New labels get the next number.

        Only the job that started a batch may resume it; any other would mark it complete without doing its work.
        """
        labels = self.labels()
        last_batch = max(labels, default=0)
        batch = next(
            (
                number
                for number, existing_label in labels.items()
                if existing_label == label
            ),
            last_batch + 1,
        )
        if batch > last_batch:
            if last_batch > self.last_finished():
                raise BatchConflict(
                    f"run {labels[last_batch]!r} to its end before {label!r}"
                )
            self.record(batch, f"label={checked_label(label)}")
        owner = self.settle(batch, "job", lambda: job)
        if owner != job:
            raise BatchConflict(f"the label {label!r} was used for the job {owner!r}")
        return batch

    def begin_first(self, label: str, job: str) -> int:
        """Like `begin`, but require this to be the warehouse's first batch."""
        if self.labels().get(1, label) != label:
            raise BatchConflict(f"the job {job!r} needs a warehouse without batches")
        return self.begin(label, job)

    def once(self, batch: int, step: str, run_step: Callable[[], object]) -> None:
        """Run a step and record it, skipping it if it is already marked complete."""
        if not self.has(batch, step):
            run_step()
            self.record(batch, step)

    def settle(self, batch: int, name: str, compute_value: Callable[[], str]) -> str:
        """Return a batch's value for `name`, computing and persisting it on first use so it is stable across restarts."""
        if not self.has(batch, f"{name}=*"):
            self.record(batch, f"{name}={compute_value()}")
        [(_, event)] = self._events(f"{batch:08d}.{name}=*")
        return event.removeprefix(f"{name}=")

    def finish(self, batch: int) -> None:
        """Mark a batch complete, making all its table writes visible to readers atomically."""
        if not self.has(batch, _FINISHED):
            self.record(batch, _FINISHED)

    def record(self, batch: int, step: str) -> None:
        files.touch(self.spark, f"{self.path}/{batch:08d}.{step}")
        log.info("batch %d: %s", batch, step)

    def has(self, batch: int, step: str) -> bool:
        return bool(self._events(f"{batch:08d}.{step}"))

    def labels(self) -> dict[int, str]:
        return {
            batch: event.removeprefix("label=")
            for batch, event in self._events("*.label=*")
        }

    def last_finished(self) -> int:
        """Return the latest completed batch, which is the one readers see, or 0 if there is none."""
        finished_batches = [
            batch
            for batch, event in self._events(f"*.{_FINISHED}")
            if event == _FINISHED
        ]
        return max(finished_batches, default=0)

    def _events(self, pattern: str) -> list[tuple[int, str]]:
        file_names = [
            path.rpartition("/")[2]
            for path in files.glob_paths(self.spark, f"{self.path}/{pattern}")
        ]
        return [
            (int(batch), event)
            for batch, event in (name.split(".", 1) for name in file_names)
        ]
