"""Cluster near-duplicate documents using an inverted index over their MinHash signatures.

1. Compute a word shingle set and a signature for each text, and deduplicate identical sets.
2. Index each document by every (coordinate, value) pair of its signature, called a token here.
   Similar documents share at least ``min_matches`` tokens, so they also share a token in their
   prefix: all but their ``min_matches - 1`` most frequent tokens.
3. Generate candidates from the prefix posting lists only. Lists with the same minimum document id
   mostly overlap and form one bucket (the ``cell`` column). A task counts collisions within a
   bucket by merging the prefix lists and binary searching the others, then verifies the matches
   against the full shingle sets.
4. Emit only a spanning forest of each task's matches, and compute the connected components.

A bucket may hold a third of the corpus, so large buckets are joined in blocks of bounded size.
Templated texts collide without meeting the similarity threshold, so they are rebucketed by rare
shingles.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.session import reliable_checkpoint

WORDS_PER_SHINGLE = 5
NUM_PERMUTATIONS = 64
FALSE_NEGATIVE_RATE = 1e-6
# Block size is measured in shingles. DOCUMENT_SHINGLES is the per-document token/posting overhead.
SHINGLES_PER_BLOCK = 500_000
DOCUMENT_SHINGLES = 512
# Rebucketing by rare shingles shuffles about as much data as joining this many unresolved blocks.
MAX_DIRECT_BLOCKS = 4
BROADCAST_IDS = 4_000_000
EDGES_PER_TASK = 100_000
SHINGLES_PER_STEP = 2048
# 2^64 divided by the golden ratio, the usual odd multiplier for mixing bits.
GOLDEN_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

NEAR_DEDUP_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w,
                                      lead(word, 3) OVER w, lead(word, 4) OVER w) AS shingle
    FROM words
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n + b.n - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON one = reached.other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster at an 85% similarity threshold."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return find_near_duplicates(documents, min_percent=85)


def find_near_duplicates(
    documents: DataFrame,
    min_percent: int = 80,
    shingle_size: int = WORDS_PER_SHINGLE,
    num_perm: int = NUM_PERMUTATIONS,
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the connected component)
    and ``kept`` (whether the document has that id). Every match is verified against the full sets
    of 64-bit shingle hashes. A pair exactly at the threshold is missed with probability
    ``FALSE_NEGATIVE_RATE``.

    Null or blank texts have an empty set and match nothing. Duplicate rows each get the same
    result. Rows with a null id and extra columns are ignored, and empty input gives empty output.
    Texts are never truncated.
    """
    min_matches = compute_match_threshold(num_perm, min_percent / 100)
    texts = documents.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    signatures = reliable_checkpoint(
        texts.mapInArrow(
            lambda batches: _compute_minhash_signatures(
                batches, shingle_size, num_perm
            ),
            "doc_id long, n_shingles long, set_hash binary, signature array<long>",
        )
    )
    distinct_sets = reliable_checkpoint(
        signatures.filter(F.col("n_shingles") > 0)
        .groupBy("set_hash", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"))
    )

    # Tokens unique to one document cannot collide, which filters out most documents. Checkpoint
    # the counts before the join, since only then can Spark split a skewed token's partition.
    postings = distinct_sets.select(
        "doc_id", F.posexplode("signature").alias("coordinate", "value")
    ).select("doc_id", F.xxhash64("coordinate", "value").alias("token"))
    shared_tokens = reliable_checkpoint(
        postings.groupBy("token").count().filter(F.col("count") > 1)
    )
    candidates = reliable_checkpoint(
        postings.join(shared_tokens, "token")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "token"))).alias(
                "rarest_first"
            )
        )
        .filter(F.size("rarest_first") >= min_matches)
        .select("doc_id", F.col("rarest_first.token").alias("tokens"))
    )

    # Full shingle sets are as large as the texts, so recompute them for the candidates only.
    candidate_ids = candidates.select("doc_id")
    if candidates.count() <= BROADCAST_IDS:
        candidate_ids = F.broadcast(candidate_ids)
    shingle_sets = reliable_checkpoint(
        texts.join(candidate_ids, "doc_id", "left_semi")
        .mapInArrow(
            lambda batches: _compute_shingle_sets(batches, shingle_size),
            "doc_id long, shingles array<long>",
        )
        .join(candidates, "doc_id")
    )

    prefix = F.slice("tokens", 1, F.size("tokens") - min_matches + 1)
    prefix_postings = shingle_sets.select(
        "doc_id",
        (F.size("shingles") + DOCUMENT_SHINGLES).alias("weight"),
        F.explode(prefix).alias("token"),
    )
    token_buckets = reliable_checkpoint(
        prefix_postings.groupBy("token")
        .agg(F.min("doc_id").alias("cell"), F.count("*").alias("count"))
        .filter(F.col("count") > 1)
    )
    members = reliable_checkpoint(
        prefix_postings.join(token_buckets, "token")
        .select("cell", "doc_id", "weight")
        .distinct()
    )
    components = _cluster_within_buckets(
        members, shingle_sets, min_matches, min_percent, block_shingles
    )

    set_components = distinct_sets.join(components, "doc_id", "left").select(
        "set_hash", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    return (
        signatures.join(set_components, "set_hash", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def compute_match_threshold(num_perm: int, similarity: float) -> int:
    """Return the highest match threshold within ``FALSE_NEGATIVE_RATE``, with a minimum of 1."""
    cdf = 0.0
    for matches in range(num_perm):
        misses = num_perm - matches
        cdf += (
            math.comb(num_perm, matches)
            * similarity**matches
            * (1 - similarity) ** misses
        )
        if cdf > FALSE_NEGATIVE_RATE:
            return max(matches, 1)
    return num_perm


def _cluster_within_buckets(
    members: DataFrame,
    shingle_sets: DataFrame,
    min_matches: int,
    min_percent: int,
    block_shingles: int,
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for each bucket member connected to a smaller id."""

    def compute_components(tiled: DataFrame) -> DataFrame:
        edges = (
            tiled.select("cell", "tile", "side", "doc_id", "component_id")
            .join(shingle_sets, "doc_id")
            .groupBy("cell", "tile")
            .applyInArrow(
                lambda tile: _join_tile(tile, min_matches, min_percent),
                "high long, low long",
            )
        )
        return connected_components(edges)

    def merge_components(components: DataFrame, tiled: DataFrame) -> DataFrame:
        merges = compute_components(tiled)
        joined = components.join(
            merges.toDF("component_id", "merged_id"), "component_id", "left"
        )
        component_id = F.coalesce("merged_id", "component_id").alias("component_id")
        return joined.select("doc_id", component_id).unionByName(merges)

    large_buckets = _find_large_buckets(members, block_shingles)
    singletons = members.withColumn("component_id", F.col("doc_id"))
    components = compute_components(_assign_blocks(singletons, large_buckets))
    unresolved = _find_unresolved_buckets(
        members, large_buckets, components, block_shingles
    )

    needs_rebucketing = F.col("outer_blocks") > MAX_DIRECT_BLOCKS
    if not unresolved.filter(needs_rebucketing).isEmpty():
        sets_to_rebucket = shingle_sets.join(
            unresolved.filter(needs_rebucketing), "doc_id", "left_semi"
        )
        rebucketed = _rebucket_by_rare_shingles(sets_to_rebucket, min_percent)
        unchanged = unresolved.filter(~needs_rebucketing).select(rebucketed.columns)
        members = reliable_checkpoint(unchanged.union(rebucketed).distinct())
        large_buckets = _find_large_buckets(members, block_shingles)
        tiled = _assign_blocks(_with_components(members, components), large_buckets)
        components = reliable_checkpoint(merge_components(components, tiled))
        unresolved = _find_unresolved_buckets(
            members, large_buckets, components, block_shingles
        )
    return (
        components
        if unresolved.isEmpty()
        else merge_components(components, _expand_block_pairs(unresolved))
    )


def _find_large_buckets(members: DataFrame, block_shingles: int) -> DataFrame:
    num_blocks = F.ceil(F.sum("weight") / block_shingles).alias("blocks")
    return reliable_checkpoint(
        members.groupBy("cell").agg(num_blocks).filter(F.col("blocks") > 1)
    )


def _with_components(members: DataFrame, components: DataFrame) -> DataFrame:
    component_id = F.coalesce("component_id", "doc_id")
    return members.join(components, "doc_id", "left").withColumn(
        "component_id", component_id
    )


def _assign_blocks(members: DataFrame, large_buckets: DataFrame) -> DataFrame:
    """Hash-partition each large bucket into blocks twice, using different salts.

    This is enough to connect a dense cluster of any size at linear cost. A small bucket is joined
    as a single block.
    """
    block_ids = [
        2 * F.pmod(F.xxhash64("doc_id", "cell", F.lit(salt)), "blocks") + salt
        for salt in (0, 1)
    ]
    tiles = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(
        F.array(*block_ids)
    )
    with_blocks = members.join(large_buckets, "cell", "left")
    return with_blocks.withColumn("tile", F.explode(tiles)).withColumn("side", F.lit(0))


def _find_unresolved_buckets(
    members: DataFrame,
    large_buckets: DataFrame,
    components: DataFrame,
    block_shingles: int,
) -> DataFrame:
    """Return the members of large buckets that still contain more than one component.

    The ``core`` column identifies each bucket's largest component by weight.
    """
    large_members = _with_components(
        members.join(large_buckets, "cell", "left_semi"), components
    )
    unresolved_buckets = reliable_checkpoint(
        large_members.groupBy("cell", "component_id")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("cell")
        .agg(
            F.max_by("component_id", "weight").alias("core"),
            F.ceil(F.max("weight") / block_shingles).alias("core_blocks"),
            F.ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias(
                "outer_blocks"
            ),
        )
        .filter(F.col("outer_blocks") > 0)
    )
    return reliable_checkpoint(large_members.join(unresolved_buckets, "cell"))


def _expand_block_pairs(unresolved: DataFrame) -> DataFrame:
    """Pair each non-core block with every block in its bucket so that no edge is missed.

    Pairs of core blocks are skipped because they already belong to the same component.
    """
    in_core = F.col("component_id") == F.col("core")
    outer_blocks = F.col("outer_blocks")
    core_blocks = F.col("core_blocks")
    id_hash = F.xxhash64("doc_id")
    block_id = F.when(in_core, outer_blocks + F.pmod(id_hash, core_blocks))
    num_pairs = F.when(in_core, outer_blocks).otherwise(outer_blocks + core_blocks)
    return (
        unresolved.withColumn("side", block_id.otherwise(F.pmod(id_hash, outer_blocks)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_pairs - 1)))
        .withColumn(
            "tile",
            F.shiftleft(F.least("side", "other"), 32) + F.greatest("side", "other"),
        )
    )


def _rebucket_by_rare_shingles(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Assign new buckets (``cell``) such that every similar pair of sets still shares a bucket.

    The overlap of two sets is limited to their rarest shared shingle and the more frequent ones.
    Positional filtering therefore indexes a set under a shingle only if that bound could meet the
    threshold, given the size of some other set in the posting list (Xiao et al., "Efficient
    Similarity Joins for Near Duplicate Detection", 2008).
    """
    size = F.size("shingles").cast("long").alias("size")
    shingles = shingle_sets.select(
        "doc_id", size, F.explode("shingles").alias("shingle")
    )
    shared = reliable_checkpoint(
        shingles.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    by_frequency_desc = F.sort_array(
        F.collect_list(F.struct("count", "shingle")), asc=False
    )
    max_overlap = F.col("place") + 1
    postings = reliable_checkpoint(
        shingles.join(shared, "shingle")
        .groupBy("doc_id", "size")
        .agg(by_frequency_desc["shingle"].alias("shingles"))
        .select("doc_id", "size", F.posexplode("shingles").alias("place", "shingle"))
        .filter(100 * max_overlap.cast("long") >= min_percent * F.col("size"))
        .withColumn(
            "reach", max_overlap * (100.0 + min_percent) / min_percent - F.col("size")
        )
    )
    shingle_buckets = reliable_checkpoint(
        postings.groupBy("shingle")
        .agg(
            F.min("doc_id").alias("cell"),
            F.count("*").alias("count"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
        )
        .filter(F.col("count") > 1)
    )
    return (
        postings.join(shingle_buckets, "shingle")
        .filter(
            (F.col("least_size") <= F.col("reach"))
            & (F.col("size") <= F.col("most_reach"))
        )
        .select("cell", "doc_id", (F.col("size") + DOCUMENT_SHINGLES).alias("weight"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``doc_id`` to ``component_id``, the minimum id in its component.

    Edges must satisfy ``high > low``. In each iteration, every node takes its smallest neighbour as
    its parent. The parent edge is then shortcut to the grandparent, and all other edges move to the
    parents of their endpoints, until every component is a star graph (Liu and Tarjan, "Simple
    Concurrent Labeling Algorithms for Connected Components", 2019).
    """
    # Coalesce, since there are far fewer edges than input rows and each iteration starts new tasks.
    edges = reliable_checkpoint(edges)
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, edges.count() // EDGES_PER_TASK)
    edges = edges.coalesce(num_partitions)
    while True:
        min_neighbours = edges.groupBy("high").agg(F.min("low").alias("parent"))
        parents = reliable_checkpoint(min_neighbours.coalesce(num_partitions))
        is_parent_edge = F.col("low") == F.col("parent")
        src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("parent"))
        dst = F.coalesce("low_parent", "low")
        edges = reliable_checkpoint(
            edges.join(parents, "high")
            .join(parents.toDF("low", "low_parent"), "low", "left")
            .filter(src != dst)
            .select(
                F.greatest(src, dst).alias("high"),
                F.least(src, dst).alias("low"),
                (~is_parent_edge | F.col("low_parent").isNotNull()).alias("moved"),
            )
            .coalesce(num_partitions)
        )
        if edges.filter(F.col("moved")).isEmpty():
            return parents.toDF("doc_id", "component_id")


def hash_shingles(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all shingles of ``shingle_size`` words.

    A shorter, non-blank text forms a single shingle. Words are split on ASCII whitespace, and only
    A-Z are lowercased.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    num_shingles = max(len(words) - shingle_size + 1, 1)
    shingles = hashes[:num_shingles]
    for i in range(1, min(shingle_size, len(words))):
        shingles = (shingles ^ shingles >> 29) * GOLDEN_MULTIPLIER + hashes[
            i : i + num_shingles
        ]
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def _compute_minhash_signatures(
    batches: Iterator[pa.RecordBatch], shingle_size: int, num_perm: int
) -> Iterator[pa.RecordBatch]:
    # Multiplying by an odd number permutes the 64-bit hashes.
    multipliers = [xxhash.xxh3_64_intdigest(b"", seed) | 1 for seed in range(num_perm)]
    permutations = np.array(multipliers, np.uint64)[:, None]
    for batch in batches:
        sizes, set_hashes = [], []
        signatures = np.full((batch.num_rows, num_perm), 2**64 - 1, np.uint64)
        for text, signature in zip(batch["text"], signatures):
            shingles = hash_shingles(text.as_py(), shingle_size)
            for start in range(0, len(shingles), SHINGLES_PER_STEP):
                permuted = permutations * shingles[start : start + SHINGLES_PER_STEP]
                np.minimum(signature, permuted.min(axis=1), out=signature)
            sizes.append(len(shingles))
            set_hashes.append(xxhash.xxh3_128_digest(shingles.tobytes()))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "set_hash": set_hashes,
                "signature": list(signatures.view(np.int64)),
            }
        )


def _compute_shingle_sets(
    batches: Iterator[pa.RecordBatch], shingle_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [
            hash_shingles(text.as_py(), shingle_size).view(np.int64)
            for text in batch["text"]
        ]
        yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": sets})


def _join_tile(tile: pa.Table, min_matches: int, min_percent: int) -> pa.Table:
    """Return component edges that span the similar pairs within one block or across two blocks."""
    tile = tile.sort_by([("side", "ascending"), ("doc_id", "ascending")])
    num_rows = tile.num_rows
    sides = tile["side"].to_numpy()
    right_start = int(sides.searchsorted(sides[-1]))
    initial_components = tile["component_id"].to_numpy()
    components = initial_components.copy()
    tokens, token_offsets = _factorize_lists(tile["tokens"])
    shingles, shingle_offsets = _factorize_lists(tile["shingles"])
    sizes = np.diff(shingle_offsets)
    in_probe = np.zeros(len(shingles), bool)
    # Shingles unique to one row cannot contribute to any overlap.
    is_repeated = np.bincount(shingles)[shingles] > 1
    repeated_counts = np.add.reduceat(is_repeated, shingle_offsets[:-1], dtype=np.int64)

    # Store all posting lists in one sorted array, encoded as ``token * num_rows + row``.
    postings = np.sort(
        tokens * num_rows + np.repeat(np.arange(num_rows), np.diff(token_offsets))
    )
    for probe in range(right_start or 1, num_rows):
        max_overlap = np.minimum(repeated_counts, repeated_counts[probe])
        is_eligible = 100 * max_overlap >= min_percent * (
            sizes + sizes[probe] - max_overlap
        )
        is_eligible &= components != components[probe]
        if not is_eligible[: right_start or probe].any():
            continue
        token_keys = tokens[token_offsets[probe] : token_offsets[probe + 1]] * num_rows
        prefix, suffix = np.split(token_keys, [len(token_keys) - min_matches + 1])
        ends = postings.searchsorted(prefix + (right_start or probe))
        prefix_rows = (
            postings[_concat_ranges(postings.searchsorted(prefix), ends)] % num_rows
        )
        collisions = np.bincount(prefix_rows, minlength=num_rows)
        candidates = np.flatnonzero(is_eligible & (collisions > 0))
        probe_shingles = shingles[shingle_offsets[probe] : shingle_offsets[probe + 1]]
        in_probe[probe_shingles] = True

        # Verify the best candidate first: if it matches, the rest of its component can be skipped.
        for rows in np.split(candidates[np.argsort(-collisions[candidates])], [1]):
            rows = rows[components[rows] != components[probe]]
            # Binary search for each candidate to avoid scanning the long posting lists.
            lookup_keys = suffix[:, None] + rows
            found = postings[postings.searchsorted(lookup_keys)] == lookup_keys
            rows = rows[collisions[rows] + found.sum(axis=0) >= min_matches]
            if not len(rows):
                continue
            hits = in_probe[
                shingles[
                    _concat_ranges(shingle_offsets[rows], shingle_offsets[rows + 1])
                ]
            ]
            overlap = np.add.reduceat(
                hits, sizes[rows].cumsum() - sizes[rows], dtype=np.int64
            )
            similar = rows[
                100 * overlap >= min_percent * (sizes[rows] + sizes[probe] - overlap)
            ]
            matched_components = components[np.append(similar, probe)]
            components[np.isin(components, matched_components)] = (
                matched_components.min()
            )
        in_probe[probe_shingles] = False

    changed = initial_components != components
    high, first_indices = np.unique(initial_components[changed], return_index=True)
    return pa.table({"high": high, "low": components[changed][first_indices]})


def _factorize_lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into dense integer codes and return them with the row offsets."""
    column = column.combine_chunks()
    _, codes = np.unique(column.flatten().to_numpy(), return_inverse=True)
    return codes, np.append(0, column.value_lengths().to_numpy().cumsum())


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[start, end)`` into one array."""
    lengths = ends - starts
    return np.arange(lengths.sum()) + np.repeat(ends - lengths.cumsum(), lengths)
