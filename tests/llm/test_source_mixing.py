from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketloom.llm.fair_schedule import (
    changed_stack,
    get_period_length,
    served,
    compute_stack_delta,
)
from marketloom.llm.source_mixing import (
    MAX_PERIOD,
    earliest_deadline_first,
    mix_sources,
    tempered_quotas,
)
from marketloom.session import session_settings
from tests.llm.support import edge_case_corpus, by_id, keeps_extra_columns
from tests.support.compare import create_df


def make_source_documents(spark, sizes: dict):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return create_df(spark, enumerate(sources), "doc_id long, source string")


def max_share_deviation(schedule: list, weights: dict) -> Fraction:
    """Return the maximum deviation, in blocks, of any source from its weighted share over all schedule prefixes."""
    block_counts = Counter()
    max_deviation = Fraction(0)
    for n_slots, scheduled_source in enumerate(schedule, 1):
        block_counts[scheduled_source] += 1
        for source, weight in weights.items():
            max_deviation = max(
                max_deviation,
                abs(
                    block_counts[source]
                    - Fraction(weight * n_slots, sum(weights.values()))
                ),
            )
    return max_deviation


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 40), max_size=8))
def test_share_deviation_stays_below_one_block(quotas):
    stream_by_slot = {
        slot: stream
        for stream, slots in enumerate(earliest_deadline_first(quotas))
        for slot in slots
    }
    assert (
        max_share_deviation(
            [stream_by_slot[slot] for slot in range(sum(quotas))],
            dict(enumerate(quotas)),
        )
        < 1
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.tuples(st.integers(0, 20), st.integers(1, 4)), max_size=6),
    st.integers(1, 40),
)
def test_segmented_schedule_matches_sequential_earliest_deadline_first(
    groups, n_segments
):
    period = get_period_length(groups)
    quotas = [quota for quota, n_streams in groups for _ in range(n_streams)]
    expected, slot_counts = [], Counter()
    for slot in range(period):
        ready = [
            stream
            for stream, quota in enumerate(quotas)
            if quota and slot_counts[stream] * period // quota <= slot
        ]
        stream = min(
            ready,
            key=lambda stream: -(-(slot_counts[stream] + 1) * period // quotas[stream]),
        )
        expected.append((stream, slot_counts[stream], slot))
        slot_counts[stream] += 1

    actual, stack = [], []
    for start, end in pairwise(period * i // n_segments for i in range(n_segments + 1)):
        actual += served(groups, start, end, stack)
        stack = changed_stack(stack, compute_stack_delta(groups, start, end))
    assert actual == expected


def test_mix_is_contiguous_and_proportional_until_a_source_is_exhausted(
    spark, as_if_large
):
    weights = {"hot": 70, "small": 20, None: 10}
    docs = make_source_documents(
        spark, {"hot": 900, "small": 63, None: 100, "unwanted": 5}
    )
    rows = by_id(mix_sources(docs, weights | {"absent": 50}, block_documents=3))
    selected = sorted(
        (row for row in rows if row.selected), key=lambda row: row.mix_position
    )

    assert len(rows) == 1068
    assert [row.mix_position for row in selected] == list(range(len(selected)))
    assert Counter(row.source for row in selected)["small"] == 63
    assert max_share_deviation([row.source for row in selected[::3]], weights) < 1
    assert all(
        row.release <= row.slot < row.deadline
        for row in rows
        if row.source != "unwanted"
    )
    assert {
        (row.weight, row.slot, row.selected) for row in rows if row.source == "unwanted"
    } == {(0, None, False)}
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert (
            by_id(mix_sources(docs.repartition(4), weights, block_documents=3)) == rows
        )


def test_downweights_only_sources_above_median_size():
    assert tempered_quotas({10_000: 1, 100: 2, 1: 1}, 0.5) == {
        10_000: 1000,
        100: 100,
        1: 1,
    }
    assert tempered_quotas({10_000: 1, 100: 2, 1: 1}, 1) == {
        10_000: 10_000,
        100: 100,
        1: 1,
    }
    assert tempered_quotas({10**12: 1, 10**10: 2}, 0.5) == {
        10**12: 10**11,
        10**10: 10**10,
    }


def test_small_source_gets_nonzero_quota_under_extreme_skew():
    assert tempered_quotas({10**10: 600, 1: 401}, 0.5) == {10**10: 10**10, 1: 1}


@pytest.mark.parametrize("max_period", [8, 32, 100])
def test_meets_source_quotas_when_corpus_exceeds_max_period(
    spark, monkeypatch, max_period
):
    monkeypatch.setattr("marketloom.llm.source_mixing.MAX_PERIOD", max_period)
    sizes = {"hot": 1600, "large": 400, "median": 100, "small": 31, None: 1}
    selected = (
        mix_sources(make_source_documents(spark, sizes), block_documents=1)
        .filter("selected")
        .collect()
    )
    # The two largest sources get quotas of 400 and 200. Mixing runs six extra slots, until the median source is next due.
    assert Counter(row.source for row in selected if row.slot < 732) == sizes | {
        "hot": 400,
        "large": 200,
    }
    assert Counter(row.source for row in selected if row.slot >= 732) == {
        "hot": 4,
        "large": 2,
    }
    assert len({row.mix_position for row in selected}) == len(selected)
    assert all(row.release <= row.slot < row.deadline for row in selected)


def test_large_mix_stays_within_one_block_of_target_shares(spark):
    sizes = {"a": 23_000, "b": 23_000, "c": 23_000, "small": 3, None: 1}
    mix = (
        mix_sources(make_source_documents(spark, sizes), block_documents=1)
        .filter("selected")
        .orderBy("mix_position")
        .collect()
    )
    assert [row.slot for row in mix] == list(range(69_004))
    assert {row.source: row.weight for row in mix} == {
        source: size / 69_004 for source, size in sizes.items()
    }
    assert max_share_deviation([row.source for row in mix], sizes) < 1
    assert all(row.release <= row.slot < row.deadline for row in mix)


@pytest.mark.parametrize("options", [{}, {"exponent": 1}])
def test_selects_all_documents_from_many_equal_sized_sources(spark, options):
    rows = mix_sources(
        make_source_documents(spark, dict.fromkeys(map(str, range(5000)), 8)), **options
    ).collect()
    assert sorted(row.mix_position for row in rows if row.selected) == list(
        range(40_000)
    )
    block_windows = {(row.weight, row.block, row.release, row.deadline) for row in rows}
    assert block_windows == {(1 / 5000, 0, 0, 5000), (1 / 5000, 1, 5000, 10_000)}


def test_computes_median_size_across_all_sources(spark, as_if_large):
    sizes = {f"large{i}": 9 for i in range(1200)} | {
        f"small{i}": 1 for i in range(1800)
    }
    rows = mix_sources(make_source_documents(spark, sizes), block_documents=1).collect()
    assert {(sizes[row.source], row.weight) for row in rows} == {
        (9, 3 / 5400),
        (1, 1 / 5400),
    }
    assert {row.source for row in rows if row.selected} == sizes.keys()
    assert all(row.release <= row.slot < row.deadline for row in rows)


@pytest.mark.parametrize("weights", [{"a": -1}, {"a": MAX_PERIOD, "b": 1}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="Weights"):
        mix_sources(make_source_documents(spark, {"a": 1, "b": 1}), weights)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = edge_case_corpus(
        spark, "long " * 100_000, "slot", "selected"
    ).withColumnRenamed("block", "turn")
    rows = by_id(mix_sources(docs))
    assert [(row.doc_id, row.slot, row.selected) for row in rows] == [
        (1, 0, True),
        (2, 0, True),
        (3, 1, True),
    ]
    assert keeps_extra_columns(row.asDict() | {"block": row.turn} for row in rows)
    assert mix_sources(docs.limit(0)).collect() == []
