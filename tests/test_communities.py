"""Station areas: planted groups are found, and no station could raise the quality by moving."""

import itertools
import random

import pytest

from spokeshare.operators.communities import communities
from spokeshare.plans import flows
from spokeshare.sources.tables import STATIONS_SCHEMA, TRIP_ENDS_SCHEMA
from tests import fixtures as fx

LINKS = "a long, b long, weight long"


def quality(links, group):
    total = sum(w for _, _, w in links)
    value = 0.0
    for g in set(group.values()):
        inside = sum(w for a, b, w in links if group[a] == group[b] == g)
        degrees = sum(w * ((group[a] == g) + (group[b] == g)) for a, b, w in links)
        value += inside / total - (degrees / (2 * total)) ** 2
    return value


def groupings(nodes):
    """Every way to put nodes into groups."""
    if not nodes:
        yield []
        return
    for rest in groupings(nodes[1:]):
        yield [[nodes[0]], *rest]
        for i in range(len(rest)):
            yield [*rest[:i], [nodes[0], *rest[i]], *rest[i + 1 :]]


def found(spark, links, **options):
    rows = communities(spark.createDataFrame(links, LINKS), **options).collect()
    return {r.node: r.community for r in rows}, rows


def assert_settled(links, group):
    reached = quality(links, group)
    for node in group:
        for other in {*group.values(), -1}:  # -1: a group of its own
            assert quality(links, group | {node: other}) <= reached + 1e-12


@pytest.mark.parametrize("seed", [1, 2])
def test_small_graphs_come_near_the_best_of_all_groupings(spark, seed):
    rng = random.Random(seed)
    links = [(a, b, rng.randint(1, 9)) for a, b in itertools.combinations(range(7), 2) if rng.random() < 0.5]
    group, _ = found(spark, links)
    ways = ({n: i for i, g in enumerate(way) for n in g} for way in groupings(sorted(group)))
    assert quality(links, group) >= max(quality(links, way) for way in ways) - 0.02
    assert_settled(links, group)


def test_planted_groups_are_found_whatever_the_order(spark):
    rng = random.Random(3)
    links = []
    for a, b in itertools.combinations(range(100, 140), 2):
        links.append((a, b, rng.randint(20, 40) if a % 4 == b % 4 else rng.randint(1, 4)))
    group, rows = found(spark, links)
    assert group == {n: 100 + n % 4 for n in range(100, 140)}
    for r in rows:
        own = [(a, b, w) for a, b, w in links if r.node in (a, b)]
        assert r.degree == sum(w for *_, w in own)
        assert r.inside == sum(w for a, b, w in own if group[a] == group[b])
    rng.shuffle(links)
    assert found(spark, [(b, a, w) for a, b, w in links])[0] == group


def test_many_blocks_settle_together(spark):
    rng = random.Random(4)
    links = [(a, b, rng.randint(1, 9)) for a, b in itertools.combinations(range(40), 2) if a % 4 == b % 4 or rng.random() < 0.2]
    group, _ = found(spark, links, block_nodes=8)
    assert_settled(links, group)
    assert quality(links, group) >= quality(links, {n: n % 4 for n in range(40)}) - 0.02


def test_no_links_give_no_rows(spark):
    assert found(spark, []) == ({}, [])


def test_trips_count_once_between_different_known_stations(spark):
    start = fx.dt.datetime(2025, 6, 6, 12)
    later = fx.dt.datetime(2026, 1, 5)
    ways = [(1, 2), (2, 1), (1, 2), (3, 4), (4, 3), (2, 3), (1, 1), (5, 9), (None, 1), (1, None)]
    rows = [(start, 9.0, a, "classic", "Casual", i) for i, (a, _) in enumerate(ways)]
    rows.append((start, 9.0, 4, "classic", "Casual", 5, later))  # corrects trip 5: 4 to 3
    ends = [(i, b) for i, (_, b) in enumerate(ways)]
    stations = [(s, "Dock", "North", "urban", False) for s in (1, 1, 2, 3, 4, 5)]
    got = flows.station_communities(
        fx.trips(spark, rows),
        spark.createDataFrame([*ends, ends[0]], TRIP_ENDS_SCHEMA),
        spark.createDataFrame(stations, STATIONS_SCHEMA),
    )
    assert sorted(map(tuple, got.collect())) == [(1, 1, 3, 3), (2, 1, 3, 3), (3, 3, 3, 3), (4, 3, 3, 3)]
