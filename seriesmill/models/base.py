"""The model interface used by the summary jobs."""

from collections.abc import Callable
from dataclasses import dataclass


@dataclass(frozen=True)
class TextModel:
    """A named ``prompt -> text`` function that runs on the executors.

    ``connect`` is called once per task and returns that function, so clients and weights are initialized on the
    executor. Cached responses are reused only for the same ``name``. Each task keeps ``concurrency`` calls in
    flight, and ``tasks``, if given, sets the number of tasks; together they limit the load on a service. A
    run's responses are persisted in ``instalments`` batches, so an interruption loses at most one batch.
    """

    name: str
    connect: Callable[[], Callable[[str], str | None]]
    concurrency: int = 1
    tasks: int | None = None
    instalments: int = 1
