"""Compute the proportionate-fair (Pfair) schedule of integer-weighted streams in independent segments.

For a stream with share ``w``, turn ``k`` is released at slot ``floor(k / w)`` and is due before slot
``ceil((k + 1) / w)``. Earliest-deadline-first (EDF) scheduling meets every deadline, so until it is exhausted each
stream deviates from its share by less than one turn (Baruah et al., "Proportionate progress", 1996). Idle slots are
skipped, so the cost scales with the number of turns regardless of the weights.

The balance (turns released minus slots elapsed) depends only on the streams. Its earlier low points determine which
turns are still pending, so a task can start at any slot and reproduce exactly the same schedule.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import Tunable

MIN_SEGMENT_TURNS = Tunable("spark.ledgerlens.llm.leastStretchTurns", 50_000)

_BATCH_ROWS = 20_000

# (slot, balance after that slot)
LowPoint = tuple[int, int]


class Turn(NamedTuple):
    """The schedule entry for block number ``turn`` of a stream."""

    stream: int
    turn: int
    release: int
    deadline: int
    time_slot: int


@dataclass(frozen=True)
class Streams:
    """The weight and number of ``turns`` of each stream. A stream's share of the slots is ``weight / period``."""

    weights: Sequence[int]
    turns: Sequence[int]
    period: int

    def release(self, stream: int, turn: int) -> int:
        return turn * self.period // self.weights[stream]

    def deadline(self, stream: int, turn: int) -> int:
        return -(-(turn + 1) * self.period // self.weights[stream])

    def released_before(self, slot: int) -> list[int]:
        return [
            min(-(-slot * weight // self.period), turns)
            for weight, turns in zip(self.weights, self.turns)
        ]

    def stretch(self, offset: int, count: int) -> range:
        """Return the slot range in which about ``count`` turns are released, starting at global turn index ``offset``."""
        end_slot = max(
            (
                self.deadline(stream, turns - 1)
                for stream, turns in enumerate(self.turns)
                if turns
            ),
            default=0,
        )
        turn_bounds = (
            offset,
            offset + count if offset + count < sum(self.turns) else sum(self.turns) + 1,
        )
        return range(
            *(
                bisect_left(
                    range(end_slot), n, key=lambda slot: sum(self.released_before(slot))
                )
                for n in turn_bounds
            )
        )

    def earliest_deadline_first(
        self, slots: range, low_points: Iterable[LowPoint] = ()
    ) -> Iterator[Turn]:
        """Yield the turns scheduled in ``slots``, breaking deadline ties by lowest stream index.

        If ``slots`` does not start at 0, ``low_points`` must hold the `balance_lows` of all earlier segments, in order.
        """
        unreleased = self._next_releases(self._taken_before(slots.start, low_points))
        current_slot = slots.start
        ready: list[tuple[int, int, int, int]] = []
        while ready or unreleased:
            current_slot = (
                current_slot if ready else max(current_slot, unreleased[0][0])
            )
            if current_slot >= slots.stop:
                return
            while unreleased and unreleased[0][0] <= current_slot:
                release, stream, turn = heapq.heappop(unreleased)
                heapq.heappush(
                    ready, (self.deadline(stream, turn), stream, turn, release)
                )
            deadline, stream, turn, release = heapq.heappop(ready)
            self._add_release(unreleased, stream, turn + 1)
            yield Turn(stream, turn, release, deadline, current_slot)
            current_slot += 1

    def balance_lows(self, slots: range) -> list[LowPoint]:
        """Return the segment's strict suffix minima: each (slot, balance) with a lower balance than all later slots."""

        def iter_pre_release_balances() -> Iterator[LowPoint]:
            prior_counts = self.released_before(slots.start)
            unreleased = self._next_releases(prior_counts)
            num_released = sum(prior_counts)
            last_release = slots.start
            while unreleased and unreleased[0][0] < slots.stop:
                release, stream, turn = heapq.heappop(unreleased)
                if release > last_release:
                    yield release - 1, num_released - release
                self._add_release(unreleased, stream, turn + 1)
                num_released = num_released + 1
                last_release = release
            yield slots.stop - 1, num_released - slots.stop

        return _find_low_points(iter_pre_release_balances()) if slots else []

    def _next_releases(self, turns: Iterable[int]) -> list[tuple[int, int, int]]:
        heap: list[tuple[int, int, int]] = []
        for stream, turn in enumerate(turns):
            self._add_release(heap, stream, turn)
        return heap

    def _add_release(
        self, heap: list[tuple[int, int, int]], stream: int, turn: int
    ) -> None:
        if turn < self.turns[stream]:
            heapq.heappush(heap, (self.release(stream, turn), stream, turn))

    def _taken_before(self, start: int, low_points: Iterable[LowPoint]) -> list[int]:
        """Count each stream's turns completed before slot ``start``: all that were due, and possibly the next one.

        The backlog is the balance plus the number of idle slots. Of the turns released up to a given slot, the number
        still pending is at most the minimum backlog since then. The rest, those with the earliest deadlines, have run.
        """
        low_points = _find_low_points(point for point in low_points if point[0] < start)
        idle_slots = max(-low_points[0][1], 0) if low_points else 0
        completed = [
            min(start * weight // self.period, turns)
            for weight, turns in zip(self.weights, self.turns)
        ]
        unresolved = [
            stream
            for stream, num_released in enumerate(self.released_before(start))
            if num_released > completed[stream]
        ]
        pending: list[tuple[int, int]] = []
        for release, stream in sorted(
            (self.release(stream, completed[stream]), stream) for stream in unresolved
        ):
            heapq.heappush(pending, (self.deadline(stream, completed[stream]), stream))
            if (
                len(pending)
                > low_points[bisect_right(low_points, (release,))][1] + idle_slots
            ):
                completed[heapq.heappop(pending)[1]] += 1
        return completed


def _find_low_points(balances: Iterable[LowPoint]) -> list[LowPoint]:
    low_points: list[LowPoint] = []
    for slot, balance in balances:
        while low_points and low_points[-1][1] >= balance:
            low_points.pop()
        low_points.append((slot, balance))
    return low_points


def schedule(spark: SparkSession, streams: Streams) -> DataFrame:
    """Return the ``time_slot`` for each ``turn`` of each ``stream``. Streams and turns are zero-indexed."""
    total_turns = sum(streams.turns)
    segment_size = max(
        MIN_SEGMENT_TURNS.get(spark),
        total_turns // int(spark.conf.get("spark.sql.shuffle.partitions")) + 1,
    )

    def map_segments(
        generate_rows: Callable[[range], Iterable[tuple[int, ...]]], *columns: str
    ) -> DataFrame:
        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            offsets = (
                offset for batch in batches for offset in batch["id"].to_pylist()
            )
            rows = (
                row
                for offset in offsets
                for row in generate_rows(streams.stretch(offset, segment_size))
            )
            while batch := list(islice(rows, _BATCH_ROWS)):
                yield pa.record_batch(
                    [pa.array(values, pa.int64()) for values in zip(*batch)],
                    names=columns,
                )

        segments = spark.range(
            0, total_turns, segment_size, max(-(-total_turns // segment_size), 1)
        )
        return segments.mapInArrow(
            process_partition, ", ".join(f"{name} bigint" for name in columns)
        )

    def schedule_segment(segment: range) -> Iterator[tuple[int, int, int]]:
        for turn in streams.earliest_deadline_first(segment, low_points):
            yield turn.stream, turn.turn, turn.time_slot

    # Each segment has at most (number of streams + 1) low points.
    low_points_df = map_segments(streams.balance_lows, "slot", "balance")
    low_points = (
        sorted(map(tuple, low_points_df.collect()))
        if total_turns > segment_size
        else []
    )
    return map_segments(schedule_segment, "stream", "turn", "time_slot")
