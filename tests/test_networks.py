"""Tests for shortest paths and connected components in route networks."""

import heapq
from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest

from farelake.plans import reports
from tests.comparing import assert_same_rows, sorted_rows
from tests.rows import fare, assign_ids, read_table


def legs(*edges: tuple[int, int, int]) -> list[dict]:
    return assign_ids(
        [fare(0, 1, price, dept_arpt_id=a, arrv_arpt_id=b) for a, b, price in edges]
    )


def dijkstra(data_dir: str) -> list[tuple]:
    fares_by_leg = defaultdict(list)
    for row in read_table(data_dir, "flight_availability"):
        leg = (row["airline_id"], row["dept_arpt_id"], row["arrv_arpt_id"])
        is_economy_leg = row["cabin_id"] == 1 and None not in leg and leg[1] != leg[2]
        if is_economy_leg and 50 < (row["fare"] or 0) < 18000:
            fares_by_leg[leg].append(row["fare"])
    graphs = defaultdict(lambda: defaultdict(dict))
    for (airline_id, src, dst), fares in fares_by_leg.items():
        graphs[airline_id][src][dst] = (2 * sum(fares) + len(fares)) // (2 * len(fares))

    shortest_paths = []
    for airline_id, graph in graphs.items():
        hub = min((-len(neighbours), src) for src, neighbours in graph.items())[1]
        queue, visited = [(0, 0, hub)], set()
        while queue:
            cost, hops, airport = heapq.heappop(queue)
            if airport not in visited:
                visited.add(airport)
                shortest_paths.append(
                    (airline_id, airport, hub, cost, hops, graph[hub].get(airport))
                )
                for dst, price in graph[airport].items():
                    heapq.heappush(queue, (cost + price, hops + 1, dst))
    return [row for row in shortest_paths if row[1] != row[2]]


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_cheapest_connections_match_dijkstra(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(reports.cheapest_connections(spark, data_dir), dijkstra(data_dir))


def test_selects_cheapest_path_and_breaks_ties_by_fewest_legs(spark, folder_with):
    chain = [(src, dst, 60) for src, dst in pairwise(range(1, 14))]
    fares = legs(*chain, (1, 13, 5000), (1, 3, 120), (13, 1, 60), (20, 21, 60))
    data_dir = folder_with(flight_availability=fares)
    connections = sorted_rows(reports.cheapest_connections(spark, data_dir))
    assert connections == sorted_rows(dijkstra(data_dir))
    assert connections[-1] == (150, 13, 1, 720, 11, 5000)


def test_empty_network_has_no_connections(spark, folder_with):
    assert reports.cheapest_connections(spark, folder_with()).isEmpty()


def test_connected_components_of_long_chains_with_tie_for_largest(spark, folder_with):
    airports = Random(1).sample(range(-50, 950), 1000)
    chains = [airports[:400], airports[400:800], airports[800:]]
    fares = legs(*((src, dst, 100) for chain in chains for src, dst in pairwise(chain)))
    components = reports.airline_network_islands(
        spark, folder_with(flight_availability=fares)
    )
    expected = [
        (150, airport, min(chain), len(chain), min(chain) == min(airports[:800]))
        for chain in chains
        for airport in chain
    ]
    assert_same_rows(components, expected)
