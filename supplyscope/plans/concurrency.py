"""Running several independent Spark jobs from one driver at once."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor


def run_all(task: Callable[[str], None], names: list[str], parallelism: int) -> None:
    """Run ``task`` for every name, up to ``parallelism`` at once; re-raise the first failure."""
    if parallelism <= 1:
        for name in names:
            task(name)
        return
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = [pool.submit(task, name) for name in names]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]
