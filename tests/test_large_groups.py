"""Tests comparing the operators that split skewed groups with brute-force implementations."""

import math
import random
from itertools import groupby, product
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from casewire.operators import ordered as ordered_ops
from casewire.operators import similarity
from casewire.operators.graph import connected_components, resolve_chains
from casewire.operators.series import daily_series
from casewire.operators.similarity import nearest_strings
from casewire.operators.skew import salted_join
from casewire.operators.spatial import cluster_within_radius, sum_within_radius
from tests.support import make_df, sort_records, rows, session_settings

EVENTS_SCHEMA = "chat int, time int, id int, state boolean"
PLACES_SCHEMA = "id int, lat double, long_ double, weight bigint"


def generate_events(seed, size, true_probability=0.5):
    rng = random.Random(seed)
    chats = [5] * 12 + list(range(10))
    return [
        (rng.choice(chats), rng.randrange(60), n, rng.random() < true_probability)
        for n in range(size)
    ]


def group_by_label(labelled):
    members = {}
    for member, label in labelled:
        members.setdefault(label, set()).add(member)
    return set(map(frozenset, members.values()))


def find_connected_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, components.values()))


def test_skewed_group_is_split_into_balanced_slices(spark, many_partitions):
    sliced = ordered_ops._slice(
        make_df(spark, EVENTS_SCHEMA, generate_events(0, 4000)),
        ["chat"],
        ["time", "id"],
    )
    assert sliced.groupBy("_slice").count().agg(F.max("count")).first()[0] < 4000 / 5


def test_daily_series_matches_plain_aggregation(spark, many_partitions):
    df = make_df(spark, EVENTS_SCHEMA, generate_events(7, 900)).selectExpr(
        "nullif(chat, 0) AS chat",
        "date_from_unix_date(time - 30) AS report_date",
        "if(state, id, NULL) AS some",
        "if(id % 3 = 0, -id, NULL) AS other",
    )
    expected = df.groupBy("chat", "report_date").agg(F.max("some"), F.sum("other"))
    result = daily_series(df, ["chat"], {"some": F.max, "other": F.sum})
    assert rows(result) == [row for row in rows(expected) if row[2:] != (None, None)]


def test_number_rows(spark, many_partitions):
    records = generate_events(1, 500)
    df = make_df(spark, EVENTS_SCHEMA, records)
    per_chat = groupby(sorted(records), key=lambda record: record[0])
    expected = [(*record, n) for _, group in per_chat for n, record in enumerate(group)]
    assert rows(ordered_ops.number_rows(df, ["time", "id"], ["chat"])) == expected
    numbered = ordered_ops.number_rows(df, ["id"])
    assert rows(numbered, "id", "position") == [(n, n) for n in range(500)]


@pytest.mark.parametrize("offers", [3, 200])
def test_asof_join_looks_back_across_slices_without_a_match(
    spark, many_partitions, offers
):
    left = generate_events(2, 400)
    right = generate_events(3, offers)
    joined = ordered_ops.asof_join(
        make_df(spark, EVENTS_SCHEMA, left),
        make_df(spark, EVENTS_SCHEMA, right),
        ["chat"],
        "time",
        "id",
    )

    def get_latest_id(chat, time):
        return max(
            (r[1:3] for r in right if r[0] == chat and r[1] <= time), default=(0, None)
        )[1]

    assert rows(joined, "id", "match.id") == [
        (n, get_latest_id(chat, time)) for chat, time, n, _ in left
    ]


@pytest.mark.parametrize("true_share", [0.01, 0.5])
def test_state_periods_span_slices(spark, many_partitions, true_share):
    records = generate_events(4, 500, true_share)
    expected = []
    for chat, events in groupby(sorted(records), key=lambda record: record[0]):
        starts = [
            (state, next(run)[1]) for state, run in groupby(events, key=lambda r: r[3])
        ]
        ends = [time for _, time in starts[1:]] + [None]
        expected += [(chat, n + 1, *starts[n], end) for n, end in enumerate(ends)]
    df = make_df(spark, EVENTS_SCHEMA, records)
    assert (
        rows(ordered_ops.state_periods(df, ["chat"], "state", "time", "id")) == expected
    )


@pytest.mark.parametrize("length", [1, 2, 3, 16, 17, 300])
def test_resolve_chains_handles_any_length_and_cycles(spark, length):
    chain = [(n, n + 1) for n in range(length)]
    cyclic_edges = [(-1, -1), (-2, -3), (-3, -4), (-4, -2), (-5, -4), (-6, -5)]
    resolved = resolve_chains(
        make_df(spark, "node bigint, target bigint", chain + cyclic_edges)
    )
    expected = [(n, length, length - n) for n, _ in chain] + [
        (n, None, None) for n, _ in cyclic_edges
    ]
    assert rows(resolved) == sort_records(expected)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1200)]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(160)]
    result = connected_components(
        make_df(spark, "a int, b int", [*edges, *edges[:9], (7, 7)])
    )
    assert group_by_label(rows(result)) == find_connected_components(edges)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_and_null_keys_and_matches_plain_join(
    spark, many_partitions, how
):
    facts = spark.range(9000).selectExpr(
        "id", "decode(id % 3, 0, NULL, 1, 7, id) AS key"
    )
    lookup = spark.range(100).selectExpr("id % 50 AS key", "id AS value")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = salted_join(facts, lookup, "key", how)
        assert rows(joined) == rows(facts.join(lookup, "key", how))
        partition_sizes = [
            size for _, size in rows(joined.groupBy(spark_partition_id()).count())
        ]
    assert max(partition_sizes) <= sum(partition_sizes) / 3


def generate_places():
    """Generate clusters at a pole and the antimeridian, co-located points and a sparse chain."""
    rng, points = random.Random(6), [(40.0, 8.0)] * 40 + [(40.1, 8.1)] * 40
    points += [(rng.uniform(89.6, 90), rng.uniform(-180, 180)) for _ in range(60)]
    points += [(rng.gauss(0, 0.12), rng.gauss(0, 0.12) % 360 - 180) for _ in range(200)]
    points += [(-30 + 0.134 * step + 0.002 * (step > 20), 20.0) for step in range(40)]
    return [
        (n, lat, long_, rng.randrange(-5, 100)) for n, (lat, long_) in enumerate(points)
    ]


def haversine_km(a, b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a[1:3], *b[1:3]))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
    )


@pytest.mark.parametrize("limits", [(4, 0), (4096, 0), (4, 6), (0, 1000)])
def test_radius_sums_are_exact_at_any_subdivision_depth(spark, limits):
    places = generate_places()
    sums = sum_within_radius(
        make_df(spark, PLACES_SCHEMA, places), "id", ["weight"], 15, *limits
    )
    assert rows(sums) == [
        (a[0], sum(b[3] for b in places if haversine_km(a, b) <= 15)) for a in places
    ]


@pytest.mark.parametrize(
    ("radius", "direct_comparisons"), [(15, 4096), (15, 1), (3, 1)]
)
def test_radius_clusters_are_exact(spark, radius, direct_comparisons):
    places = generate_places()
    result = cluster_within_radius(
        make_df(spark, PLACES_SCHEMA, places), radius, direct_comparisons
    )
    edges = [
        (a[0], b[0]) for a, b in product(places, places) if haversine_km(a, b) <= radius
    ]
    assert group_by_label(rows(result, "id", "cluster")) == find_connected_components(
        edges
    )


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_char != target_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize(
    ("max_distance", "crowded_bucket"), [(2, 64), (2, 1), (1, 1), (3, 4)]
)
def test_nearest_strings_are_exact_at_any_bucket_split_depth(
    spark, max_distance, crowded_bucket
):
    rng = random.Random(max_distance + crowded_bucket)

    def generate_name():
        letters = rng.choices(
            rng.choice(["ab", "abcdeñ😀", "uvwxyz"]), k=rng.randrange(7)
        )
        return "".join(letters) + rng.choice(["", ",north", ",north", ",nort"])

    queries = {generate_name() for _ in range(150)}
    candidates = [(generate_name(), f"{rng.random():.6f}") for _ in range(120)]
    nearest = {
        q: min((edit_distance(q, text), label) for text, label in candidates)
        for q in queries
    }
    result = nearest_strings(
        make_df(spark, "text string", [(text,) for text in queries]),
        make_df(spark, "text string, label string", candidates),
        max_distance,
        crowded_bucket,
    )
    assert rows(result) == sorted(
        (q, label, d) for q, (d, label) in nearest.items() if d <= max_distance
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_long_common_affixes_are_trimmed_at_once_without_losing_matches(
    spark, monkeypatch, seed
):
    rng = random.Random(seed)
    prefix, suffix = ("".join(rng.choices("abcdefgh", k=length)) for length in (12, 60))

    def generate_name():
        return prefix + "".join(rng.choices("abcx", k=rng.randrange(1, 4))) + suffix

    def add_typo(text):
        index = rng.choice([rng.randrange(len(text)), rng.randrange(9, 18)])
        return (
            text[:index] + rng.choice(["", "x"]) + text[index + rng.choice([0, 1, 1]) :]
        )

    queries = {add_typo(add_typo(generate_name())) for _ in range(60)}
    candidates = [(generate_name(), f"{rng.random():.6f}") for _ in range(30)]
    nearest = {
        q: min((edit_distance(q, text), label) for text, label in candidates)
        for q in queries
    }
    segments_spy = Mock(wraps=similarity._segments)
    monkeypatch.setattr(similarity, "_segments", segments_spy)
    result = nearest_strings(
        make_df(spark, "text string", [(text,) for text in queries]),
        make_df(spark, "text string, label string", candidates),
        max_distance=2,
        crowded_bucket=1,
    )
    assert rows(result) == sorted(
        (q, label, d) for q, (d, label) in nearest.items() if d <= 2
    )
    assert segments_spy.call_count <= 7
