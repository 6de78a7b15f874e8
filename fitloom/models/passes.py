"""Run multiple model fits in shared Spark passes.

A fit is a generator that yields a list of aggregation requests and receives their results. Any number of fits can
run together, each progressing independently, so the total number of passes is that of the longest-running fit.
"""

from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from typing import Any, Protocol

from fitloom.models.blocks import Block, Blocks

MAX_TASK_SUM_BYTES = 256 * 2**20


class Request(Protocol):
    @property
    def n_bytes(self) -> int:
        """Upper bound on the size in bytes of the request and one task's partial aggregates for it."""

    def measure(self, block: Block) -> Any:
        """Compute the partial aggregates for one block."""

    def finish(self, total: Any) -> Any:
        """Finalise the total over all blocks for the fit. Large aggregates are finalised on the executors."""


type Fit[Result] = Generator[list[Request], list, Result]


def combine_fits[Result](fits: Iterable[Fit[Result]]) -> Fit[list[Result]]:
    """Combine fits into a single fit that batches their requests and returns their results in input order."""
    fits, results = list(fits), {}
    responses = dict.fromkeys(range(len(fits)))
    while True:
        pending = {}
        for index, response in responses.items():
            try:
                pending[index] = fits[index].send(response)
            except StopIteration as stop:
                results[index] = stop.value
        if not pending:
            return [results[index] for index in range(len(fits))]
        response_iter = iter(
            (yield [request for requests in pending.values() for request in requests])
        )
        responses = {
            index: [next(response_iter) for _ in requests]
            for index, requests in pending.items()
        }


def batch_by_size(sizes: Iterable[int], limit: int) -> Iterator[slice]:
    """Yield slices of consecutive items with a total size of at most ``limit``. Oversized items get their own batch."""
    start = stop = total = 0
    for size in sizes:
        if stop > start and total + size > limit:
            yield slice(start, stop)
            start, total = stop, 0
        stop, total = stop + 1, total + size
    if stop > start:
        yield slice(start, stop)


def answer(blocks: Blocks, requests: Sequence[Request]) -> list:
    """Evaluate the requests in one pass, or in several if their aggregates exceed the per-task size limit."""
    results = []
    for batch in batch_by_size(
        (request.n_bytes for request in requests), MAX_TASK_SUM_BYTES
    ):
        results += blocks.total_each(
            requests[batch],
            lambda block, request: request.measure(block),
            lambda request, total: request.finish(total),
            sum(request.n_bytes for request in requests[batch]),
        )
    return results


def run_fit[Result](
    fit: Fit[Result], handle_requests: Callable[[list[Request]], list]
) -> Result:
    """Run a fit to completion and return its result."""
    responses = None
    while True:
        try:
            requests = fit.send(responses)
        except StopIteration as stop:
            return stop.value
        responses = handle_requests(requests)
