"""Track job progress with completion markers so that a restart resumes the interrupted run."""

from collections.abc import Iterator
from contextlib import contextmanager

from tillwise import files
from tillwise.sources.warehouse import Warehouse


def is_done(warehouse: Warehouse, step: str) -> bool:
    """Return whether the step has a completion marker written by `mark_done`."""
    return files.exists(warehouse.spark, _marker_path(warehouse, step))


def mark_done(warehouse: Warehouse, step: str) -> None:
    """Write the completion marker for a step."""
    files.write_text(warehouse.spark, _marker_path(warehouse, step))


@contextmanager
def resumable(
    warehouse: Warehouse, job: str, within: str | None = None
) -> Iterator[str]:
    """Yield the ID of the job's incomplete run, or a new ID, and mark the run done on success.

    If `within` is a parent run ID, the job is a stage of that run: its ID is derived from the
    parent's and no marker is written.
    """
    if within:
        yield f"{within}.{job}"
        return
    completed_runs = files.list_paths(
        warehouse.spark, _marker_path(warehouse, f"{job}-[0-9]*")
    )
    run_id = f"{job}-{len(completed_runs) + 1}"
    yield run_id
    mark_done(warehouse, run_id)


def _marker_path(warehouse: Warehouse, step: str) -> str:
    return f"{warehouse.root}/_runs/{step}.done"
