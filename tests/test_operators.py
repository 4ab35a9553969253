"""Compare each operator with a brute-force Python implementation on random rows with a hot key, ties and nulls."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from functools import partial
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.brute_force import edit_distance, reference_trimmed_stats
from tests.builders import load_time
from tests.comparison import assert_rows_equal, to_tuples
from wardhouse.operators import dedup, frames, joins, ranking, sequences, temporal
from wardhouse.operators.frames import create_local_df
from wardhouse.operators.graph import connected_components
from wardhouse.operators.outliers import trim_outliers
from wardhouse.operators.similarity import similar_texts
from wardhouse.operators.statistics import (
    distribution,
    exact_percentile,
    frequent_values,
)
from wardhouse.session import settings

KEYS = ["hot"] * 6 + ["a", "b", "", None]


@pytest.fixture
def chance() -> random.Random:
    return random.Random(1)


def generate_random_events(
    rng: random.Random, count: int
) -> list[tuple[str | None, datetime]]:
    """Generate (key, timestamp) pairs on a four-hour grid so ties are common. The range spans a DST transition."""
    start = datetime(2025, 3, 1, 2)
    return [
        (rng.choice(KEYS), start + timedelta(hours=4 * rng.randrange(150)))
        for _ in range(count)
    ]


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def test_dedup_keeps_latest_load_and_breaks_ties_ascending_nulls_last(spark):
    rows = [
        ("k", "a", 1, load_time(1)),
        ("k", None, 1, load_time(2)),
        ("k", "b", None, load_time(2)),
        ("k", "b", 9, load_time(2)),
        (None, "z", 1, load_time(1)),
        (None, "Z", 1, load_time(1)),
    ]
    df = create_local_df(
        spark, rows * 2, "key string, name string, size int, loaded timestamp"
    ).repartition(3)
    assert_rows_equal(dedup.dedup_latest(df, ["key"], "loaded"), [rows[3], rows[5]])
    assert_rows_equal(dedup.dedup_first(df, ["key"]), [rows[0], rows[5]])
    aggregated_df = df.groupBy("key").agg(
        dedup.latest_row(["name", "size"], "loaded").alias("row")
    )
    assert_rows_equal(
        aggregated_df.select("key", "row.name", "row.size"), [rows[3][:3], rows[5][:3]]
    )


@pytest.mark.parametrize(
    "salt",
    [None, joins.Salt("id"), joins.Salt()],
    ids=["plain", "by column", "by task"],
)
def test_null_keys_match_only_in_null_safe_joins(spark, salt):
    child_df = create_local_df(
        spark, [(1, "a"), (2, None), (3, ""), (None, "x")], "id int, key string"
    )
    parent_df = create_local_df(spark, [("a", 10), (None, 20)], "key string, size int")
    inner_join = partial(joins.lookup, child_df, parent_df, ["key"], "inner", salt=salt)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_rows_equal(inner_join(), [(1, "a", 10)])
        assert_rows_equal(inner_join(match_nulls=True), [(1, "a", 10), (2, None, 20)])
        assert_rows_equal(
            joins.drop_orphans(child_df, parent_df.union(parent_df), "key", salt),
            [(1, "a")],
        )
        assert_rows_equal(
            joins.find_orphans(child_df, parent_df, "key", salt),
            [(2, None), (3, ""), (None, "x")],
        )


def test_reports_sort_nulls_last_in_both_directions(spark):
    df = create_local_df(spark, [(None,), (1,), (2,)], "n int")
    assert to_tuples(frames.sort_report(df, "n", descending=["n"])) == [
        (2,),
        (1,),
        (None,),
    ]
    assert to_tuples(frames.preview(df, "n", size=2)) == [(1,), (2,)]


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_and_lag_carry_across_time_buckets(spark, chance, descending):
    rows = [
        (key, time, chance.choice([None, 1, 5]))
        for key, time in dict.fromkeys(generate_random_events(chance, 300))
    ]
    expected = []
    for key, series in group_by_key(
        (key, (time, amount)) for key, time, amount in rows
    ).items():
        total = previous = None
        for time, amount in reversed(series) if descending else series:
            expected.append((key, time, total, previous))
            total = total if amount is None else (total or 0) + amount
            previous = time

    ordering = sequences.by_local_time(["key"], "time", descending=descending)
    df = create_local_df(spark, rows, "key string, time timestamp_ntz, amount int")
    df = sequences.with_running_aggregates(df, ordering, total=(F.sum, "amount"))
    df = sequences.with_previous(df, ordering, ["time"], "previous")
    assert_rows_equal(
        df.select("key", "time", "total", F.col("previous.time").alias("before")),
        expected,
    )


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_asof_join_finds_nearest_event(spark, chance, forward, strict):
    rows = [
        *generate_random_events(chance, 300),
        ("hot", None),
        ("lonely", datetime(2025, 3, 5)),
    ]
    events = [
        (key, time, f"{key} {time}")
        for key, time in [*generate_random_events(chance, 40), ("hot", None)]
    ]

    def find_nearest_event(key, time):
        if key is None or time is None:
            return None, None
        key_events = [
            (ts, note)
            for event_key, ts, note in events
            if event_key == key and ts is not None
        ]
        candidates = [
            (ts, note)
            for ts, note in key_events
            if (not strict if ts == time else (ts > time) == forward)
        ]
        return (min if forward else max)(candidates, default=(None, None))

    left_df = create_local_df(spark, rows, "key string, time timestamp_ntz")
    right_df = create_local_df(
        spark, events, "key string, at timestamp_ntz, note string"
    )
    joined_df = temporal.asof_join(
        left_df, right_df, ["key"], "time", "at", forward=forward, strict=strict
    )
    assert_rows_equal(joined_df, [(*row, *find_nearest_event(*row)) for row in rows])


def test_sessionize_starts_new_session_only_when_gap_is_exceeded(spark, chance):
    gap = timedelta(days=1)
    events = [
        event for event in generate_random_events(chance, 120) if event[0] is not None
    ]
    expected = []
    for key, times in group_by_key(events).items():
        session = 1
        for previous, time in zip([times[0], *times], times, strict=False):
            session += time - previous > gap
            expected.append((key, time, session))
    df = create_local_df(spark, events, "key string, time timestamp_ntz")
    assert_rows_equal(
        temporal.sessionize(df, ["key"], "time", gap, "session"), expected
    )
    with pytest.raises(ValueError, match="at least a day"):
        temporal.sessionize(df, ["key"], "time", timedelta(hours=1), "session")


def test_count_overlaps_excludes_adjacent_intervals(spark, chance):
    events = [
        event for event in generate_random_events(chance, 250) if event[0] is not None
    ]
    intervals = [
        (key, start, start + timedelta(hours=chance.choice([1, 4, 8, 400])))
        for key, start in events
    ]
    expected = [
        (k, s, e, sum(k == k2 and s < e2 and s2 < e for k2, s2, e2 in intervals) - 1)
        for k, s, e in intervals
    ]
    df = create_local_df(
        spark, intervals, "key string, start timestamp_ntz, end timestamp_ntz"
    )
    assert_rows_equal(
        temporal.count_overlaps(df, ["key"], "start", "end", "overlaps"), expected
    )


def test_rolling_distinct_counts_each_member_once_per_window(spark, chance):
    start = date(2025, 1, 1)
    events = [
        (chance.choice("aaaabcdef"), chance.choice([*range(20), *range(45, 60)]))
        for _ in range(60)
    ]
    days = range(min(day for _, day in events), max(day for _, day in events) + 1)
    expected = [
        (
            start + timedelta(day),
            *[
                len({key for key, offset in events if day - span < offset <= day})
                for span in (1, 7)
            ],
        )
        for day in days
    ]
    dated_events = [(key, start + timedelta(offset)) for key, offset in events]
    df = create_local_df(spark, [("a", None), *dated_events], "who string, day date")
    assert_rows_equal(
        temporal.rolling_distinct(df, "who", "day", {"daily": 1, "weekly": 7}), expected
    )


def test_ties_share_rank_and_are_all_included_in_top_n(spark, chance):
    rows = [(chance.choice(KEYS), chance.randrange(-5, 25)) for _ in range(120)]
    ranked = [
        (key, value, 1 + sum(k == key and v > value for k, v in rows))
        for key, value in rows
    ]
    df = create_local_df(spark, rows, "key string, value int")
    assert_rows_equal(ranking.with_rank(df, ["key"], "value", "rank"), ranked)
    assert_rows_equal(
        ranking.top_n_per_group(df, ["key"], "value", 3, "rank"),
        [row for row in ranked if row[2] <= 3],
    )


@pytest.mark.parametrize("size", [0, 3, 97])
def test_tied_values_can_span_multiple_tiers(spark, chance, size):
    values = sorted(
        (chance.choice([0, 0, 0, -4, 7, 900]) for _ in range(size)), reverse=True
    )
    tier_counts = Counter(
        (10 * position // size + 1, value) for position, value in enumerate(values)
    )
    tiers_df = ranking.split_into_tiers(
        create_local_df(spark, [(value,) for value in values], "value int"), "value", 10
    )
    assert_rows_equal(
        tiers_df,
        [(*tier_and_value, count) for tier_and_value, count in tier_counts.items()],
    )


def test_sample_is_uniform_and_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(4003).select(
        "id", F.when(F.col("id") < 4000, F.floor(F.col("id") / 40)).alias("group")
    )

    def collect_sample(input_df, seed):
        return sorted(
            to_tuples(ranking.sample_per_group(input_df, ["group"], "id", 10, seed))
        )

    sample = collect_sample(df, seed=1)
    expected_sizes = {(group, 4.0): 10 for group in range(100)} | {(None, 1.0): 3}
    assert Counter((group, weight) for _, group, weight in sample) == expected_sizes
    assert 440 < sum(row_id % 40 < 20 for row_id, _, _ in sample) < 560
    assert (
        sample
        == collect_sample(df.repartition(5), seed=1)
        != collect_sample(df, seed=2)
    )


def test_exact_percentile_uses_nearest_rank(spark, chance):
    rows = [(chance.choice(KEYS), round(chance.gauss(0, 3), 1)) for _ in range(300)]
    rows += [("forty", float(n)) for n in range(40)]
    expected = [
        (
            key,
            *[
                values[math.ceil(len(values) * per_mille / 1000) - 1]
                for per_mille in (25, 500, 975)
            ],
        )
        for key, values in group_by_key(rows).items()
    ]
    by_key = distribution(
        create_local_df(spark, rows, "key string, value double"), ["key"], "value"
    ).groupBy("key")
    assert_rows_equal(
        by_key.agg(
            *[exact_percentile("value", quantile) for quantile in (0.025, 0.5, 0.975)]
        ),
        expected,
    )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    row_id, total = F.col("id"), 200_000
    value = F.when(row_id % 100 == 0, "common").when(row_id % 250 == 1, "rare")
    df = spark.range(total).select(
        value.when(row_id % 10 != 3, row_id.cast("string")).alias("value")
    )
    estimates = dict(to_tuples(frequent_values(df, "value", 0.0075)))
    assert estimates == {"common": pytest.approx(total / 100, abs=total / 1000)}
    assert frequent_values(df.limit(0), "value", 0.0075).isEmpty()


@pytest.mark.parametrize("most_values_per_task", [0, 30, 100_000])
def test_trim_outliers_matches_reference_in_single_task_and_distributed_modes(
    spark, chance, most_values_per_task
):
    groups = {
        "layered": [round(chance.gauss(5, 1), 1) for _ in range(200)]
        + [40.0, 1e4, -1e12],
        "narrow": [1e9 + step / 4 for step in range(20)] + [1e9 + 500],
        "equal": [0.1] * 3,
        None: [7.0],
    }
    df = create_local_df(
        spark,
        [(key, v) for key, values in groups.items() for v in values],
        "key string, v double",
    )
    trimmed_df = trim_outliers(df, ["key"], "v", 3, most_values_per_task)
    assert_rows_equal(
        trimmed_df,
        [(key, *reference_trimmed_stats(values)) for key, values in groups.items()],
    )


@pytest.mark.parametrize("max_edits", [1, 2, 3])
@pytest.mark.parametrize("crowded", [False, True])
def test_similar_texts_finds_exactly_the_pairs_within_edit_distance(
    spark, chance, max_edits, crowded
):
    def misspell(word: str) -> str:
        for _ in range(chance.randrange(4)):
            pos = chance.randint(0, len(word))
            word = (
                word[:pos]
                + chance.choice(["", "a", "b", "é", "😀"])
                + word[pos + chance.randrange(2) :]
            )
        return word

    base_texts = (
        ["", "ab", "abab", "aébaab"] * 90
        if crowded
        else ["a made-up näme", "long " * 30] * 12
    )
    rows = list(
        dict.fromkeys(
            (chance.choice([1, 1, 1, 2]), misspell(text)) for text in base_texts
        )
    )
    distances = [
        (k, *sorted([a, b]), edit_distance(a, b))
        for (k, a), (k2, b) in combinations(rows, 2)
        if k == k2
    ]
    pairs_df = similar_texts(
        create_local_df(spark, rows * 2, "block int, name string"),
        ["block"],
        "name",
        max_edits,
    )
    assert_rows_equal(pairs_df, [pair for pair in distances if pair[3] <= max_edits])


def test_connected_components_handles_chain_star_and_cycle(spark, chance):
    chain = chance.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(999, leaf) for leaf in range(500, 600)],
    ]
    edges += [(700, 701), (701, 700), (800, 800)]
    expected = [
        *[(n, 0, 200) for n in chain],
        *[(n, 500, 101) for n in (999, *range(500, 600))],
    ]
    expected += [(700, 700, 2), (701, 700, 2)]
    edges_df = create_local_df(spark, edges, "a int, b int")
    assert_rows_equal(connected_components(edges_df), expected)
    assert connected_components(edges_df.limit(0)).isEmpty()
