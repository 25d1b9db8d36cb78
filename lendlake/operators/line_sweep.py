"""The sequential step of ``waiting_lines``: assigning turns to the capacity-constrained holds in each block."""

from __future__ import annotations

from collections import defaultdict, deque, namedtuple
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from heapq import heappop, heappush
from itertools import groupby

import numpy as np
import pyarrow as pa

# A record is one of: a hold, with the number of turns ``ahead`` of it and its user's initial capacity (``room``);
# a ``page`` of sort keys (moments) for a book's next turns; or a delta to a user's ``room``.
# Holds have a null ``moment`` and sort first.
RECORD_COLUMNS = (
    "block",
    "moment",
    "queue_id",
    "book_id",
    "user_id",
    "ahead",
    "room",
    "page",
)
SERVED_SCHEMA = (
    "block long, queue_id long, user_id long, moment string, closing_id long"
)

Record = namedtuple("Record", RECORD_COLUMNS)
_MOMENT, _AFTER_ALL = "S32", b"~"


@dataclass(slots=True)
class _HoldQueue:
    """A book's constrained holds (``behind`` unconstrained ones or at the ``front``) and its current page of turns."""

    behind: deque[Record] = field(default_factory=deque)
    front: list[Record] = field(default_factory=list)
    page: np.ndarray = field(default_factory=lambda: np.empty(0, _MOMENT))
    page_start: int = 0
    offered: int = 0
    taken: int = 0


class _BlockSweep:
    """Sweep a block in ``moment`` order, visiting only turns where a constrained hold can be first in the queue."""

    def __init__(self) -> None:
        self.lines: dict[int, _HoldQueue] = defaultdict(_HoldQueue)
        self.room: dict[int, int] = {}
        self.skipped: dict[int, list[Record]] = defaultdict(list)
        self.called: list[tuple[bytes, int, int]] = []
        self.served: list[tuple[Record, str]] = []

    def sweep(self, records: Iterable[Record]) -> list[tuple[Record, str]]:
        for record in records:
            if record.moment is None:
                self.lines[record.book_id].behind.append(record)
                self.room[record.user_id] = record.room
                continue
            self._offer_before(moment := record.moment.encode())
            if record.page:
                queue = self.lines[record.book_id]
                queue.page_start += len(queue.page)
                queue.page = np.frombuffer(record.page.encode(), _MOMENT)
                self._call(record.book_id, queue.page_start)
                continue
            self.room[record.user_id] += record.room
            for hold in (
                self.skipped.pop(record.user_id, ())
                if self.room[record.user_id] > 0
                else ()
            ):
                queue = self.lines[hold.book_id]
                heappush(queue.front, hold)
                self._call(
                    hold.book_id,
                    queue.page_start + int(queue.page.searchsorted(moment)),
                )
        self._offer_before(_AFTER_ALL)
        return self.served

    def _call(self, book_id: int, turn: int) -> None:
        """Schedule the first turn from ``turn`` on not reserved for an unconstrained hold, if it is in the current page."""
        queue = self.lines[book_id]
        if queue.behind and not queue.front:
            turn = max(turn, queue.behind[0].ahead + queue.taken)
        if (queue.behind or queue.front) and turn < queue.page_start + len(queue.page):
            heappush(self.called, (queue.page[turn - queue.page_start], book_id, turn))

    def _offer_before(self, cutoff: bytes) -> None:
        while self.called and self.called[0][0] < cutoff:
            moment, book_id, turn = heappop(self.called)
            queue = self.lines[book_id]
            if turn < queue.offered:
                continue
            while queue.behind and queue.behind[0].ahead + queue.taken <= turn:
                heappush(queue.front, queue.behind.popleft())
            while queue.front and self.room[queue.front[0].user_id] <= 0:
                self.skipped[queue.front[0].user_id].append(heappop(queue.front))
            if queue.front:
                self.room[queue.front[0].user_id] -= 1
                self.served.append((heappop(queue.front), moment.decode()))
                queue.taken += 1
            queue.offered = turn + 1
            self._call(book_id, queue.offered)


def sweep_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the served holds for each block. Input records must be sorted by block, moment and hold."""
    records = (
        Record(*row) for batch in batches for row in zip(*batch.to_pydict().values())
    )
    for block, block_records in groupby(records, key=lambda record: record.block):
        if served := _BlockSweep().sweep(block_records):
            holds, moments = zip(*served)
            yield pa.record_batch(
                {
                    "block": [block] * len(served),
                    "queue_id": [hold.queue_id for hold in holds],
                    "user_id": [hold.user_id for hold in holds],
                    "moment": moments,
                    "closing_id": [int(moment[16:], 16) - 2**63 for moment in moments],
                }
            )
