"""Fault injection for simulating a job crash during a write."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

from tickerloom.sources.changes import ChangeTable


class Stopped(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stop_while_writing(after: int = 0, *, halfway: bool = True) -> Iterator[None]:
    """Allow ``after`` batch writes to succeed, then raise ``Stopped`` on the next one.

    With ``halfway``, that batch is left with half of its data files and no ``_SUCCESS`` marker.
    Otherwise it is fully written before the crash.
    """
    original_write = ChangeTable.write
    batch_counter = count()

    def write_or_crash(table, batch_id, changes):
        should_crash = next(batch_counter) >= after
        result = original_write(table, batch_id, changes)
        if not should_crash:
            return result
        batch_dir = Path(table.path, f"batch={batch_id}")
        for path in (
            [batch_dir / "_SUCCESS", *sorted(batch_dir.glob("*.parquet"))[::2]]
            if halfway
            else ()
        ):
            path.unlink()
        raise Stopped("stopped while writing")

    with mock.patch.object(ChangeTable, "write", write_or_crash):
        yield
