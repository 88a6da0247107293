"""Compute one period of an exact earliest-deadline-first (EDF) schedule, in parallel over slot ranges.

Streams with the same number of turns share release times and deadlines, so they are tracked as one group.

Each range needs to know which blocks are pending at its start. The pending count after each slot is independent of
the scheduling order, so a first pass uses LIFO order, whose per-range stack deltas can be chained. Under any other
order, each pending block maps to a distinct entry of that stack with the same or an earlier release time. EDF leaves
pending the blocks with the latest deadlines that can be matched in this way.
"""

import heapq
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, islice, pairwise
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession

from marketloom.session import shuffle_partitions

# Groups of consecutive streams, as (turns per stream per period, stream count).
Groups = Sequence[tuple[int, int]]
# Pending blocks, oldest first, as (release slot, block count).
Stack = list[tuple[int, int]]


def get_period_length(groups: Groups) -> int:
    return sum(turns * num_streams for turns, num_streams in groups)


def build_period_schedule(spark: SparkSession, groups: Groups) -> DataFrame:
    """Assign a ``period_slot`` to every ``turn`` of every ``stream``, breaking deadline ties by stream order."""
    period = get_period_length(groups)
    num_tasks = shuffle_partitions(spark)
    sc = spark.sparkContext
    slot_ranges = list(
        pairwise(period * task // num_tasks for task in range(num_tasks + 1))
    )
    deltas = (
        sc.parallelize(slot_ranges)
        .map(lambda slot_range: compute_stack_delta(groups, *slot_range))
        .collect()
    )
    stacks = islice(accumulate(deltas, changed_stack, initial=[]), num_tasks)
    tasks_rdd = sc.parallelize(
        [
            (*slot_range, stack)
            for slot_range, stack in zip(slot_ranges, stacks, strict=True)
        ]
    )
    slots_rdd = tasks_rdd.flatMap(lambda task_args: served(groups, *task_args))
    return spark.createDataFrame(
        slots_rdd, "stream long, turn long, period_slot long", verifySchema=False
    )


def compute_stack_delta(groups: Groups, start: int, end: int) -> tuple[int, Stack]:
    """Return the number of earlier blocks popped during slots ``[start, end)`` and the new entries still pending."""
    num_popped, stack = 0, []
    for slot, released in _iter_releases(groups, start, end):
        if released:
            stack.append((slot, sum(groups[group][1] for group, _ in released)))
        num_popped += 1 - _pop_blocks(stack, len(stack), 1)
    return num_popped, stack


def changed_stack(stack: Stack, change: tuple[int, Stack]) -> Stack:
    (num_popped, pushed), remaining = change, list(stack)
    _pop_blocks(remaining, len(remaining), num_popped)
    return remaining + pushed


def served(
    groups: Groups, start: int, end: int, stack: Stack
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(stream, turn, slot)`` for slots ``[start, end)``, given the ``stack`` of blocks pending at ``start``."""
    period = get_period_length(groups)
    stack = list(stack)
    group_ends = list(accumulate(num_streams for _, num_streams in groups))

    def deadline_key(group: int, turn: int) -> tuple[int, int, int]:
        return -(-(turn + 1) * period // groups[group][0]), group, turn

    pending = []
    active = [
        (group, start * turns)
        for group, (turns, _) in enumerate(groups)
        if turns and start * turns % period
    ]
    for deadline, group, turn in sorted(
        (deadline_key(group, share // period) for group, share in active), reverse=True
    ):
        turns, num_streams = groups[group]
        if remaining := _pop_blocks(
            stack,
            bisect_right(stack, turn * period // turns, key=itemgetter(0)),
            num_streams,
        ):
            heapq.heappush(pending, (deadline, group, turn, remaining))

    for slot, released in _iter_releases(groups, start, end):
        for group, turn in released:
            heapq.heappush(pending, (*deadline_key(group, turn), groups[group][1]))
        deadline, group, turn, remaining = heapq.heappop(pending)
        if remaining > 1:
            heapq.heappush(pending, (deadline, group, turn, remaining - 1))
        yield group_ends[group] - remaining, turn, slot


def _iter_releases(
    groups: Groups, start: int, end: int
) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Yield each slot in ``[start, end)`` with the ``(group, turn)`` pairs released at that slot."""
    period = get_period_length(groups)

    def release_key(group: int, turn: int) -> tuple[int, int, int]:
        return turn * period // groups[group][0], group, turn

    heap = sorted(
        release_key(group, -(-start * turns // period))
        for group, (turns, _) in enumerate(groups)
        if turns
    )
    for slot in range(start, end):
        released = []
        while heap[0][0] == slot:
            _, group, turn = heap[0]
            heapq.heapreplace(heap, release_key(group, turn + 1))
            released.append((group, turn))
        yield slot, released


def _pop_blocks(stack: Stack, height: int, max_blocks: int) -> int:
    """Pop up to ``max_blocks`` blocks from the bottom ``height`` entries, newest first, and return the count."""
    num_popped = 0
    while height and num_popped < max_blocks:
        height -= 1
        release_slot, num_blocks = stack[height]
        num_to_pop = min(num_blocks, max_blocks - num_popped)
        stack[height : height + 1] = (
            [(release_slot, num_blocks - num_to_pop)] if num_to_pop < num_blocks else []
        )
        num_popped += num_to_pop
    return num_popped
