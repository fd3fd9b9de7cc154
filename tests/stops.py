"""Fault injection helpers that crash a job at a catalog write or interleave a concurrent job."""

import threading
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from itertools import count
from unittest.mock import patch

from pyspark.errors import StreamingQueryException

from streamhealth.sinks.catalog import Catalog

_WRITE_OPERATIONS = ("create", "attach", "claim", "drop")


class Stop(Exception):
    pass


@contextmanager
def stop_after(max_writes: int) -> Iterator[None]:
    """Simulate a crash: raise Stop after `max_writes` catalog writes and reject any later ones."""
    write_counter = count(1)
    lock = threading.Lock()
    crashed = threading.Event()

    def inject_failure(write: Callable) -> Callable:
        def wrapper(*args, **kwargs):
            with lock:
                result = None if crashed.is_set() else write(*args, **kwargs)
                if next(write_counter) >= max_writes:
                    crashed.set()
                    raise Stop
            return result

        return wrapper

    with ExitStack() as stack:
        for name in _WRITE_OPERATIONS:
            stack.enter_context(
                patch.object(Catalog, name, inject_failure(getattr(Catalog, name)))
            )
        yield


@contextmanager
def stop_at_publishing(after_publish: bool) -> Iterator[None]:
    """Raise Stop once a load has written all its data, just before or after it is published."""
    original_claim = Catalog.claim

    def failing_claim(*args) -> None:
        if after_publish:
            original_claim(*args)
        raise Stop

    with patch.object(Catalog, "claim", failing_claim):
        yield


@contextmanager
def interrupt_at(
    step: int | str, concurrent_job: Callable[[], object]
) -> Iterator[list[str]]:
    """Run `concurrent_job` once, before the catalog statement matching `step` (index or substring).

    Yields the statements executed by the interrupted job.
    """
    original_run = Catalog._run
    statements = []
    started = threading.Event()

    def run_interleaved(catalog: Catalog, statement: str) -> list:
        if not started.is_set():
            statements.append(statement)
            if step in statement if isinstance(step, str) else len(statements) > step:
                started.set()
                concurrent_job()
        return original_run(catalog, statement)

    with patch.object(Catalog, "_run", run_interleaved):
        yield statements


def interrupt_before_publish(
    concurrent_job: Callable[[], object],
) -> AbstractContextManager:
    return interrupt_at("ADD PARTITION (`state` = 'published'", concurrent_job)


def run_with_interruptions(job: Callable[[], object]) -> None:
    """Run a job three times: crashing before publishing, crashing after it, then to completion."""
    for after_publish in (False, True):
        with stop_at_publishing(after_publish):
            assert is_interrupted(job)
    job()


def is_interrupted(job: Callable[[], object]) -> bool:
    try:
        job()
    except Stop:
        return True
    except StreamingQueryException as error:
        if "tests.stops.Stop" not in str(error):
            raise
        return True
    return False
