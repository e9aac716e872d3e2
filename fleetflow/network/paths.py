"""Zone graph algorithms: reachability, shortest paths, strongly connected components and PageRank.

Trips are scanned once and aggregated into an edge list, which all later iterations reuse.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetflow.functions.columns import explode_variants, integer_divide
from fleetflow.functions.zones import ZONE_LIMIT, are_known_zones
from fleetflow.operators.trips import clean_trips, with_zone_ids
from fleetflow.session import reliable_checkpoint, repartition_for_parallelism
from fleetflow.sources.schemas import RAW_TRIPS

_PAIR_KEY = ["from_zone", "to_zone"]
_WORD_BITS = 64
_MAX_DOUBLINGS = math.ceil(math.log2(ZONE_LIMIT))
# Relative improvements below this threshold are floating-point noise from the summation order.
_ROUNDING_EPSILON = 1e-13

_TOLERANCE = 1e-12


def observed_links(trips: DataFrame) -> DataFrame:
    """Return ``(from_zone, to_zone, trips, distance)`` edges between known zones, with self-loops.

    This is the only scan of the trips. The result is checkpointed because graph algorithms read it
    repeatedly. With fewer than a thousand zones, it has fewer than a million rows.
    """
    edges = trips.groupBy(
        F.col("pu_zone").alias("from_zone"), F.col("do_zone").alias("to_zone")
    ).agg(F.count("*").alias("trips"), F.avg("distance").alias("distance"))
    return reliable_checkpoint(edges).filter(are_known_zones("from_zone", "to_zone"))


def weighted_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(zone, ends)``: each zone in the graph and its outbound plus inbound trip count."""
    endpoints = edges.select(
        "trips", explode_variants({"zone": "from_zone"}, {"zone": "to_zone"})
    )
    return endpoints.groupBy("zone").agg(F.sum("trips").alias("ends"))


def reachable_pairs(edges: DataFrame) -> DataFrame:
    """Return the reflexive transitive closure of the graph as ``(from_zone, to_zone)`` pairs.

    Each zone's reachable set is stored as a bitmap. Each iteration ORs in the bitmaps of the zones
    in that set, 64 zones per operation, doubling the number of hops covered. Label propagation
    would instead need one iteration per zone on the longest path.
    """
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("to_zone") % _WORD_BITS
    )
    bitmaps = reliable_checkpoint(
        edges.select(*_PAIR_KEY)
        .union(weighted_degrees(edges).select("zone", "zone"))
        .groupBy("from_zone", integer_divide("to_zone", _WORD_BITS).alias("word"))
        .agg(F.bit_or(bit_mask).alias("bits"))
    )
    pair_count = None
    while True:
        pairs = (
            bitmaps.withColumn(
                "place", F.explode(F.sequence(F.lit(0), F.lit(_WORD_BITS - 1)))
            )
            .filter(F.getbit("bits", "place") == 1)
            .select(
                "from_zone",
                (F.col("word") * _WORD_BITS + F.col("place")).alias("to_zone"),
            )
        )
        previous_count = pair_count
        pair_count = pairs.count()
        if pair_count == previous_count:
            return pairs
        # Small enough to broadcast: at most a thousand zones with sixteen 64-bit words each.
        bitmaps = reliable_checkpoint(
            pairs.join(
                F.broadcast(bitmaps.withColumnRenamed("from_zone", "to_zone")),
                "to_zone",
            )
            .groupBy("from_zone", "word")
            .agg(F.bit_or("bits").alias("bits"))
        )


def shortest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest paths over observed routes, including pairs with no direct route.

    Returns ``(from_zone, to_zone, path_distance, direct_distance)`` for each connected pair of
    distinct zones. Each iteration self-joins the paths, doubling the number of hops covered. Ten
    iterations suffice for any zone graph, and the loop exits early once no path improves.
    """
    raw_trips = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    edges = observed_links(with_zone_ids(clean_trips(raw_trips)))

    paths = edges.filter(F.col("from_zone") != F.col("to_zone")).select(
        *_PAIR_KEY,
        F.col("distance").alias("path_distance"),
        F.col("distance").alias("direct_distance"),
        F.lit(True).alias("improved"),
    )
    for _ in range(_MAX_DOUBLINGS):
        paths = reliable_checkpoint(_extend_paths(paths))
        if paths.filter(F.col("improved")).isEmpty():
            break
    return paths.drop("improved")


def reachable_zone_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the zone graph.

    Returns ``(zone, group_id, group_size, has_exit)``. ``has_exit`` is true if and only if the
    component can reach a zone outside it. Vehicles cannot leave a component without an exit.
    """
    raw_trips = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    edges = observed_links(with_zone_ids(clean_trips(raw_trips)))

    true_lit, false_lit = F.lit(True), F.lit(False)
    reachable = reachable_pairs(edges).select(
        explode_variants(
            {
                "zone": "from_zone",
                "other": "to_zone",
                "out": true_lit,
                "back": false_lit,
            },
            {
                "zone": "to_zone",
                "other": "from_zone",
                "out": false_lit,
                "back": true_lit,
            },
        )
    )
    is_mutually_reachable = F.col("out") & F.col("back")
    return (
        reachable.groupBy("zone", "other")
        .agg(F.bool_or("out").alias("out"), F.bool_or("back").alias("back"))
        .groupBy("zone")
        .agg(
            F.min(F.when(is_mutually_reachable, F.col("other"))).alias("group_id"),
            F.count_if(is_mutually_reachable).alias("group_size"),
            F.bool_or(F.col("out") & ~F.col("back")).alias("has_exit"),
        )
    )


def fleet_steady_state(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Compute each zone's steady-state share of the fleet using PageRank.

    With probability ``damping`` a vehicle takes one of its zone's outbound trips. Otherwise, or if
    there are none, it moves to a random zone. The shares are proportional to the solution of
    ``x - damping * P.T @ x = 1``, where ``P`` is the transition matrix. Spark computes the
    matrix-vector product, so the solver only handles vectors with one value per zone.
    """
    raw_trips = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    edges = observed_links(with_zone_ids(clean_trips(raw_trips)))

    zones = np.sort(weighted_degrees(edges).toArrow()["zone"].to_numpy())
    prob = F.col("trips") / F.sum("trips").over(Window.partitionBy("from_zone"))
    transitions = reliable_checkpoint(
        edges.select("from_zone", "to_zone", prob.alias("chance"))
    )

    def apply_pagerank_operator(ranks: np.ndarray) -> np.ndarray:
        ranks_df = spark.createDataFrame(
            pa.table({"from_zone": zones, "vehicles": ranks})
        )
        arrivals = (
            transitions.join(F.broadcast(ranks_df), "from_zone")
            .groupBy("to_zone")
            .agg(F.sum(F.col("vehicles") * F.col("chance")).alias("vehicles"))
            .toArrow()
        )
        inflow = np.zeros(len(zones))
        inflow[np.searchsorted(zones, arrivals["to_zone"])] = arrivals["vehicles"]
        return ranks - damping * inflow

    weights = (
        _solve_gmres(apply_pagerank_operator, np.ones(len(zones)))
        if len(zones)
        else np.zeros(0)
    )
    return spark.createDataFrame(
        pa.table({"zone": zones, "fleet_share": weights / weights.sum()})
    )


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Extend the paths improved in the last iteration; only these can start a new shortest path."""
    first_legs = repartition_for_parallelism(
        paths.filter(F.col("improved")), "from_zone"
    ).select(
        "from_zone",
        F.col("to_zone").alias("via"),
        F.col("path_distance").alias("so_far"),
    )
    second_legs = paths.select(
        F.col("from_zone").alias("via"),
        "to_zone",
        F.col("path_distance").alias("onward"),
    )
    # Safe to broadcast: there are fewer than a million zone pairs, regardless of trip volume.
    candidates = (
        first_legs.join(F.broadcast(second_legs), "via")
        .filter(F.col("from_zone") != F.col("to_zone"))
        .groupBy(*_PAIR_KEY)
        .agg(F.min(F.col("so_far") + F.col("onward")).alias("offer"))
    )
    current = F.col("path_distance")
    return paths.join(candidates, _PAIR_KEY, "full").select(
        *_PAIR_KEY,
        F.least(current, "offer").alias("path_distance"),
        "direct_distance",
        (current.isNull() | (F.col("offer") < current * (1 - _ROUNDING_EPSILON))).alias(
            "improved"
        ),
    )


def _solve_gmres(
    operator: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve ``operator(x) = rhs`` with the generalized minimal residual method (GMRES).

    Each operator call runs a Spark job. GMRES needs about twenty calls, whereas power iteration
    would need up to 170 for the same precision.
    """
    basis = (rhs / np.linalg.norm(rhs))[:, None]
    basis_images = np.empty((len(rhs), 0))
    while True:
        basis_images = np.column_stack([basis_images, operator(basis[:, -1])])
        coeffs = np.linalg.lstsq(basis_images, rhs)[0]
        converged = np.linalg.norm(
            basis_images @ coeffs - rhs
        ) <= _TOLERANCE * np.linalg.norm(rhs)
        if converged or len(coeffs) == len(rhs):
            return basis @ coeffs
        orthonormal = np.linalg.qr(np.column_stack([basis, basis_images[:, -1]])).Q
        basis = np.column_stack([basis, orthonormal[:, -1]])
