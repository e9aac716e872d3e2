"""Community detection: cluster zones into districts so that most trips stay within a district.

The objective is modularity. Starting with one district per zone, each iteration uses Spark to score
all edges against the current assignment and propose the best move for each zone and each district.
Only those proposals and the zone labels, a few thousand values at most, reach the driver.
"""

from collections import Counter
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetflow.functions.columns import explode_variants
from fleetflow.functions.zones import ZONE_LIMIT
from fleetflow.network.paths import observed_links, weighted_degrees
from fleetflow.operators.trips import clean_trips, with_zone_ids
from fleetflow.sources.schemas import RAW_TRIPS

MIN_GAIN = 5e-6


class _Move(NamedTuple):
    """A proposed move of ``zones`` to ``target``, or to a new district if ``target`` is None.

    ``trips`` is the resulting change in the number of intra-district trips.
    """

    zones: frozenset[int]
    source: int
    target: int | None
    trips: int


class _DistrictAssignment:
    """Zone-to-district mapping, with the weighted degree (``ends``) of each zone and district."""

    def __init__(self, zone_ends: dict[int, int]):
        self.zone_ends = zone_ends
        self.district_of = {zone: zone for zone in zone_ends}
        self.district_ends = Counter(zone_ends)
        self.all_ends = sum(zone_ends.values())
        self._new_labels = count(ZONE_LIMIT)

    def members(self, district: int) -> frozenset[int]:
        return frozenset(
            zone for zone, label in self.district_of.items() if label == district
        )

    def gain(self, move: _Move) -> float:
        degree = sum(self.zone_ends[zone] for zone in move.zones)
        degree_diff = self.district_ends[move.target] - (
            self.district_ends[move.source] - degree
        )
        return 2 * (move.trips - degree * degree_diff / self.all_ends) / self.all_ends

    def improve(self, proposals: list[_Move]) -> bool:
        """Apply non-conflicting moves, highest gain first, and return whether any was applied.

        Within an iteration a district is a source or a target, never both. Earlier moves can then
        only increase a later move's trips, so each applied move raises modularity and the search
        cannot oscillate.
        """
        sources = set()
        targets = set()
        moved_zones = set()
        for move in sorted(
            proposals, key=lambda move: (-self.gain(move), sorted(move.zones))
        ):
            conflicts = (
                move.source in targets
                or move.target in sources
                or moved_zones & move.zones
            )
            if conflicts or self.gain(move) <= MIN_GAIN:
                continue
            target = next(self._new_labels) if move.target is None else move.target
            for zone in move.zones:
                self.district_of[zone] = target
                self.district_ends[move.source] -= self.zone_ends[zone]
                self.district_ends[target] += self.zone_ends[zone]
            sources.add(move.source)
            targets.add(target)
            moved_zones |= move.zones
        return bool(moved_zones)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        districts = list(self.district_of.values())
        columns = {
            "zone": list(self.district_of),
            "district": districts,
            "zone_ends": list(self.zone_ends.values()),
            "district_ends": [self.district_ends[district] for district in districts],
        }
        schema = ", ".join(f"{name} bigint" for name in columns)
        return spark.createDataFrame(pa.table(columns), schema)


def service_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones into dispatch districts so that most trips stay within a district.

    Returns ``(zone, district)``, with each district labeled by its lowest zone ID. No single-zone
    move or merge of two districts improves modularity by more than ``MIN_GAIN``.
    """
    raw_trips = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    edges = observed_links(with_zone_ids(clean_trips(raw_trips)))

    assignment = _DistrictAssignment(dict(weighted_degrees(edges).collect()))
    undirected_edges = edges.filter(F.col("from_zone") != F.col("to_zone")).select(
        "trips",
        explode_variants(
            {"here": "from_zone", "there": "to_zone"},
            {"here": "to_zone", "there": "from_zone"},
        ),
    )
    improving = bool(assignment.district_of)
    while improving:
        improving = assignment.improve(_propose_moves(undirected_edges, assignment))
    min_zone = F.min("zone").over(Window.partitionBy("district"))
    return assignment.to_frame(spark).select("zone", min_zone.alias("district"))


def _propose_moves(edges: DataFrame, assignment: _DistrictAssignment) -> list[_Move]:
    moves = []
    for zone, source, intra_trips, best in _best_target_districts(
        edges, assignment
    ).collect():
        if zone is None:
            # Merge the smaller district into the larger, which can then still accept other moves.
            smaller, larger = sorted(
                (source, best.target), key=assignment.district_ends.get
            )
            moves.append(
                _Move(assignment.members(smaller), smaller, larger, best.trips)
            )
            continue
        moves.append(_Move(frozenset([zone]), source, None, -intra_trips))
        if best:
            moves.append(
                _Move(frozenset([zone]), source, best.target, best.trips - intra_trips)
            )
    return moves


def _best_target_districts(
    edges: DataFrame, assignment: _DistrictAssignment
) -> DataFrame:
    """Return the best target for each zone, and for each whole district (null ``zone``).

    ``own_trips`` counts trips to and from the rest of the current district. ``best`` is the other
    district whose shared trip count most exceeds the count expected from the weighted degrees.
    """
    labels = F.broadcast(assignment.to_frame(edges.sparkSession))
    null_zone = F.lit(None).cast("long")
    is_internal = F.col("source") == F.col("target")
    excess_trips = F.col("trips") - F.col("ends") * (
        F.col("target_ends") / assignment.all_ends
    )
    return (
        edges.join(labels.alias("a"), F.col("here") == F.col("a.zone"))
        .join(labels.alias("b"), F.col("there") == F.col("b.zone"))
        .select(
            "trips",
            F.col("a.district").alias("source"),
            F.col("b.district").alias("target"),
            F.col("b.district_ends").alias("target_ends"),
            explode_variants(
                {"zone": "here", "ends": "a.zone_ends"},
                {"zone": null_zone, "ends": "a.district_ends"},
            ),
        )
        .filter(F.isnotnull("zone") | ~is_internal)
        .groupBy("zone", "ends", "source", "target", "target_ends")
        .agg(F.sum("trips").alias("trips"))
        .groupBy("zone", "source")
        .agg(
            F.sum(F.when(is_internal, F.col("trips")).otherwise(0)).alias("own_trips"),
            F.max(
                F.when(~is_internal, F.struct(excess_trips, "target", "trips"))
            ).alias("best"),
        )
    )
