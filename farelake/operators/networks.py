"""Graph algorithms over each airline's priced routes.

All airlines are processed together by iterating joins and aggregations until convergence. Each
iteration is materialized to shared storage, which truncates lineage and limits recomputation after
an executor failure to one iteration.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    greatest,
    inline,
    least,
    lit,
    row_number,
    struct,
    when,
)

from farelake.functions.prices import rounded_mean_units
from farelake.operators.averages import total_aggregates
from farelake.operators.comparisons import filter_comparable_fares
from farelake.operators.ordering import first_per_key
from farelake.rules import ECONOMY_ID, ROUTE_KEY
from farelake.scratch import materialize

NODE_KEYS = ["airline_id", "airport_id"]


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each (`airport_id`, `other`) edge in both directions."""
    both_directions = array(
        struct("airport_id", "other"),
        struct(col("other").alias("airport_id"), col("airport_id").alias("other")),
    )
    return edges.select("airline_id", inline(both_directions))


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step on distinct edges from higher to lower airport ids.

    See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each window partition
    holds one airport's distinct neighbours, so its size is bounded by the number of airports.
    """
    node = col("airport_id")
    neighbour = col("other")
    min_node = col("lowest")
    neighbourhood_min = least(
        F.min(neighbour).over(Window.partitionBy(NODE_KEYS)), node
    )
    large_star = (
        _symmetrize_edges(edges)
        .withColumn("lowest", neighbourhood_min)
        .filter(neighbour > node)
        .select("airline_id", neighbour.alias("airport_id"), min_node.alias("other"))
        .distinct()
    )
    new_source = when(neighbour == min_node, node).otherwise(neighbour)
    return (
        large_star.withColumn("lowest", neighbourhood_min)
        .select("airline_id", new_source.alias("airport_id"), min_node.alias("other"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every airport with an edge to a lower airport id has no other edges."""
    edges_by_node = _symmetrize_edges(edges).groupBy(NODE_KEYS)
    node_stats = edges_by_node.agg(
        F.min("other").alias("lowest"), count("*").alias("links")
    )
    return node_stats.filter(
        (col("lowest") < col("airport_id")) & (col("links") > 1)
    ).isEmpty()


def find_connected_components(fares: DataFrame) -> DataFrame:
    """Label each airline's airports with their connected component.

    The number of iterations grows logarithmically with the component's diameter.
    """
    endpoints = [
        greatest(*ROUTE_KEY).alias("airport_id"),
        least(*ROUTE_KEY).alias("other"),
    ]
    edges = filter_comparable_fares(fares).select("airline_id", *endpoints).distinct()
    edges = materialize(_contract_stars(edges))
    while not _is_star_forest(edges):
        edges = materialize(_contract_stars(edges))

    component_id = least("airport_id", "other").alias("island_id")
    members = _symmetrize_edges(edges).select(*NODE_KEYS, component_id).distinct()
    size_window = Window.partitionBy("airline_id").orderBy(
        desc("island_size"), "island_id"
    )
    component_sizes = (
        members.groupBy("airline_id", "island_id")
        .agg(count("*").alias("island_size"))
        .withColumn("is_main", row_number().over(size_window) == 1)
    )
    with_sizes = members.join(component_sizes, ["airline_id", "island_id"])
    return with_sizes.select(*NODE_KEYS, "island_id", "island_size", "is_main")


def compute_leg_prices(fares: DataFrame, cabin_id: int = ECONOMY_ID) -> DataFrame:
    """Return each airline's directed routes with their mean fare in whole dollars as `price`."""
    cabin_fares = filter_comparable_fares(fares).filter(col("cabin_id") == cabin_id)
    price = rounded_mean_units(col("fare_total"), col("fare_count"), 1).alias("price")
    return (
        cabin_fares.groupBy("airline_id", *ROUTE_KEY)
        .agg(*total_aggregates())
        .select("airline_id", *ROUTE_KEY, price)
    )


def find_cheapest_paths_from_hubs(legs: DataFrame) -> DataFrame:
    """Find the cheapest path from each airline's hub to every reachable airport.

    Uses the Bellman-Ford algorithm, extending only the paths improved in the previous iteration.
    """
    legs = materialize(legs.withColumnRenamed("dept_arpt_id", "airport_id"))
    hub_candidates = legs.groupBy(NODE_KEYS).agg((-count("*")).alias("rank"))
    hubs = first_per_key(hub_candidates, ["airline_id"], ["rank", "airport_id"]).select(
        *NODE_KEYS,
        col("airport_id").alias("hub_id"),
        lit(0).cast("bigint").alias("total_fare"),
        lit(0).alias("legs"),
    )

    def extend_paths(paths: DataFrame) -> DataFrame:
        with_next_leg = paths.join(legs, NODE_KEYS).filter(
            col("arrv_arpt_id") != col("hub_id")
        )
        return with_next_leg.select(
            "airline_id",
            col("arrv_arpt_id").alias("airport_id"),
            "hub_id",
            (col("total_fare") + col("price")).alias("total_fare"),
            (col("legs") + 1).alias("legs"),
        )

    best_paths = frontier = direct_paths = materialize(extend_paths(hubs))
    path_length = 1
    while not frontier.isEmpty():
        candidate_paths = best_paths.unionByName(extend_paths(frontier))
        best_paths = materialize(
            first_per_key(candidate_paths, NODE_KEYS, ["total_fare", "legs"])
        )
        path_length += 1
        frontier = best_paths.filter(col("legs") == path_length)

    direct_fares = direct_paths.select(
        *NODE_KEYS, col("total_fare").alias("direct_fare")
    )
    with_direct_fares = best_paths.join(direct_fares, NODE_KEYS, "left")
    return with_direct_fares.select(
        *NODE_KEYS, "hub_id", "total_fare", "legs", "direct_fare"
    )
