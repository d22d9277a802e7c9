"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

Each distinct text is indexed under every (coordinate, value) pair of its signature. Two texts
*collide* in each posting list that contains both, and become a candidate pair if their collision
count reaches a match threshold. Candidates are verified against their full shingle sets, and the
verified edges are grouped into connected components.

Collisions are counted without merging most of the posting lists:

- **Prefix filtering.** A text's lists are sorted by ascending length. Two texts with ``t`` collisions
  share a list that is not among the last ``t - 1`` of either, so only the prefix is merged. The long
  lists caused by shared boilerplate are skipped and only probed through the signatures.
- **Leader matching.** The members of a list are first compared with its most representative member.
  This connects a cluster of near-duplicates in time linear in its size.
- **Pruning.** The remaining pairs are merged in tiles of bounded size. The merge skips members that
  are already connected, pairs covered by a shorter list, and pairs that can no longer reach the
  threshold. Lists are never truncated, so no candidate is lost.

The cost is quadratic only among texts whose similarity falls just below the threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from cellferry.llm import arrays
from cellferry.llm.batches import (
    with_computed_columns,
    text_digest,
    temp_column_name,
    to_valid_utf8,
    with_struct_fields,
)
from cellferry.llm.components import find_connected_components
from cellferry.llm.frames import min_per_key
from cellferry.llm.shingles import MAX_COORDINATES, Shingles
from cellferry.settings import session_settings
from cellferry.sources.files import materialize, scratch_scope

# Target number of shingles per posting list block, and the minimum that each text counts for.
# Together they bound both the pair count and the text size of a tile (a pair of blocks).
_BLOCK_SHINGLES = 1 << 17
_LEAST_SHINGLES = 1 << 8

# Number of coordinates to compare before pruning pairs that can no longer reach the threshold.
_MERGE_STEP = 16

_STEP_SETTINGS = {
    # Every step is materialized, so its shuffle files can be deleted without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split joins skewed by long posting lists, even if the downstream aggregation needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    ``max_miss_rate`` bounds the probability that a pair exactly at the threshold has too few
    collisions to become a candidate. This false negative rate drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_coordinates: int = 128
    max_miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle has at least one word, and the threshold lies above 0 and up to 1"
            )
        if not 0 < self.n_coordinates <= MAX_COORDINATES or self.min_collisions < 1:
            raise ValueError(
                f"use enough coordinates for the miss rate, and at most {MAX_COORDINATES}"
            )

    @cached_property
    def min_collisions(self) -> int:
        """The highest match threshold that satisfies ``max_miss_rate``. Collisions are binomially distributed."""
        n, p = self.n_coordinates, self.threshold
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.max_miss_rate for cdf in accumulate(pmf))

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(str(self.threshold)).as_integer_ratio()

    def links(self, first: set, second: set) -> bool:
        n_shared = len(first & second)
        return (
            n_shared * self._ratio[1]
            >= (len(first) + len(second) - n_shared) * self._ratio[0]
        )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near-duplicate documents into connected components of the text similarity graph.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer words than the shingle
    size forms a single shingle; long texts are not truncated. Every row is returned with these columns
    added or replaced: ``n_shingles`` (distinct shingle count), ``component_id`` (the smallest id in
    its group) and ``kept`` (whether that is the row's own id).

    A null, empty or blank text has no shingles and forms its own group. Rows that share an id are
    each grouped by their own text, and duplicate rows get identical results. A null id is the smallest
    only if its group has no other id. Empty input returns no rows. ``docs`` is scanned three times.
    """
    groups = _build_duplicate_groups(
        docs, similarity or SimilarityConfig(), id_column, text_column
    )
    digest_column = temp_column_name()
    group_column = temp_column_name()
    # Add the digest as a column so that the text is shuffled only if the caller uses it downstream.
    joined = docs.withColumn(
        digest_column, text_digest(to_valid_utf8(text_column))
    ).join(
        groups.select(
            col("digest").alias(digest_column),
            struct("n_shingles", "component_id").alias(group_column),
        ),
        digest_column,
    )
    doc_id = col(id_column)
    n_shingles = col(f"{group_column}.n_shingles")
    component_id = when(n_shingles > 0, col(f"{group_column}.component_id")).otherwise(
        doc_id
    )
    result = struct(
        n_shingles.alias("n_shingles"),
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )
    return with_struct_fields(joined, result).drop(digest_column, group_column)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, returning exactly one unmodified row per :func:`find_near_duplicates` group.

    The row with the smallest id is kept. Ties between equal or null ids are broken by row contents.
    Rows without words are only deduplicated by id and text.
    """
    groups = _build_duplicate_groups(
        docs, similarity or SimilarityConfig(), id_column, text_column
    )
    text = coalesce(to_valid_utf8(text_column), lit(""))

    def build_join_key(digest: Column, doc_id: Column) -> Column:
        return concat(digest, to_json(array(doc_id)).cast("binary")).alias("key")

    keyed = docs.select(
        build_join_key(text_digest(text), col(id_column)),
        text.rlike(r"[^ \t-\r]").alias("has_words"),
        struct("*").alias("row"),
    )
    canonical_keys = groups.where("is_first").select(
        build_join_key(col("digest"), col("component_id")), "is_first"
    )
    tie_breaker = xxhash64(to_json(col("row").dropFields(text_column)))
    ranked = keyed.withColumn(
        "place", row_number().over(Window.partitionBy("key").orderBy(tie_breaker))
    )
    return (
        ranked.where("place = 1")
        .join(canonical_keys, "key", "left")
        .where("is_first OR NOT has_words")
        .select("row.*")
    )


def _build_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return ``digest``, ``n_shingles``, ``component_id`` and ``is_first`` for each distinct text."""
    text = to_valid_utf8(text_column)
    rows = docs.select(
        col(id_column).alias("id"),
        text_digest(text).alias("digest"),
        text.alias("text"),
    )
    with scratch_scope(), session_settings(docs.sparkSession, _STEP_SETTINGS):
        nodes = materialize(_sign(rows, similarity))
        candidate_nodes = materialize(_order_shared_keys(nodes, similarity))
        candidate_digests = nodes.join(candidate_nodes, "node", "left_semi").select(
            "digest", "node"
        )
        texts = materialize(
            rows.drop("id")
            .dropDuplicates(["digest"])
            .join(candidate_digests, "digest")
            .drop("digest")
        )

        postings = _build_prefix_postings(candidate_nodes, similarity)
        leaders = materialize(_select_leaders(postings))
        leader_roots = find_connected_components(
            _verify_candidates(
                _match_leaders(postings, leaders, candidate_nodes, similarity),
                texts,
                similarity,
            )
        )
        tiles = _build_remaining_tiles(
            _with_roots(candidate_nodes, leader_roots), leaders, similarity
        )
        tile_roots = find_connected_components(
            _verify_candidates(_match_tiles(tiles, similarity), texts, similarity)
        )

        nodes_with_roots = _with_roots(
            _with_roots(nodes.drop("keys"), leader_roots), tile_roots, "root"
        )
        canonical_docs = min_per_key(
            nodes_with_roots,
            "root",
            struct(isnull("id"), "id", "digest").alias("first"),
        )
        labelled = nodes_with_roots.join(canonical_docs, "root").select(
            "digest",
            "n_shingles",
            col("first.id").alias("component_id"),
            (col("first.digest") == col("digest")).alias("is_first"),
        )
        return materialize(labelled, is_result=True)


def _with_roots(
    rows: DataFrame, roots: DataFrame, node_column: str = "node"
) -> DataFrame:
    """Set ``root`` to the component root of the node in ``node_column``."""
    joined = rows.join(roots.toDF(node_column, "found"), node_column, "left")
    return joined.withColumn("root", coalesce("found", node_column)).drop("found")


def _sign(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one numbered ``node`` per distinct text, with its smallest ``id`` and MinHash posting ``keys``."""

    def compute_signatures(texts: pa.Array) -> dict:
        shingles = Shingles(texts, similarity.shingle_words)
        return {
            "n_shingles": shingles.set_sizes(),
            "keys": shingles.posting_keys(similarity.n_coordinates),
        }

    return (
        with_computed_columns(
            rows, col("text"), compute_signatures, "n_shingles long, keys array<long>"
        )
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            *(F.first(name).alias(name) for name in ("n_shingles", "keys")),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _order_shared_keys(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return nodes with enough shared keys to match another, sorting those keys by ascending frequency."""
    postings = nodes.select("node", explode("keys").alias("key"))
    key_counts = (
        postings.groupBy("key").agg(count("*").alias("length")).where("length > 1")
    )
    shared_keys = (
        postings.join(materialize(key_counts), "key")
        .groupBy("node")
        .agg(
            collect_list(struct("length", "key")).alias("lists"),
            F.sum("length").alias("typicality"),
        )
        .where(size("lists") >= similarity.min_collisions)
    )
    weights = nodes.select(
        "node", greatest("n_shingles", lit(_LEAST_SHINGLES)).alias("weight")
    )
    return shared_keys.select(
        "node", "typicality", sort_array("lists")["key"].alias("keys")
    ).join(weights, "node")


def _build_prefix_postings(
    candidate_nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Explode each node's prefix into one row per ``key``, with the node's ``previous`` key."""
    prefix = F.slice("keys", 1, size("keys") - similarity.min_collisions + 1)
    postings = candidate_nodes.select("*", posexplode(prefix).alias("place", "key"))
    return postings.withColumn("previous", get("keys", col("place") - 1)).drop(
        "keys", "place"
    )


def _select_leaders(postings: DataFrame) -> DataFrame:
    """Select the member with the most widely shared keys as ``leader`` of each multi-member posting list."""
    list_stats = postings.groupBy("key").agg(
        F.max(struct("typicality", "node"))["node"].alias("leader"),
        count("*").alias("members"),
    )
    return list_stats.where("members > 1").drop("members")


def _match_leaders(
    postings: DataFrame,
    leaders: DataFrame,
    candidate_nodes: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the (member, leader) pairs that reach the match threshold, each as its own tile."""
    node_keys = candidate_nodes.select("node", "keys")
    pairs = (
        postings.join(leaders, "key")
        .where("node != leader")
        .select("node", "leader")
        .distinct()
        .join(node_keys.toDF("leader", "leader_keys"), "leader")
        .join(node_keys, "node")
        .where(
            size(array_intersect("keys", "leader_keys")) >= similarity.min_collisions
        )
    )
    members = (
        struct(col(name).alias("node"), col(name).alias("root"))
        for name in ("node", "leader")
    )
    return pairs.select(
        struct("node", "leader").alias("tile"),
        array(*members).alias("members"),
        lit([0, 1]).alias("pairs"),
    )


def _build_remaining_tiles(
    candidate_nodes: DataFrame, leaders: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tiles covering the pairs in each posting list that are unconnected after leader matching.

    Two members need no comparison if they have the same root (already connected) or the same previous
    key (already covered by that list). The blocks of a list's largest such equivalence class are
    numbered last and never paired with each other, so the cost scales with the members outside it.
    """
    classes = array(
        struct(lit("root").alias("kind"), col("root").alias("value")),
        when(
            isnotnull("previous"),
            struct(lit("previous").alias("kind"), col("previous").alias("value")),
        ),
    )
    postings = (
        _build_prefix_postings(candidate_nodes, similarity)
        .join(leaders, "key")
        .where("node != leader")
        .withColumn("classes", array_compact(classes))
    )
    by_class = postings.select(
        "key", "weight", explode("classes").alias("class")
    ).groupBy("key", "class")
    total_weight = F.sum(when(col("class.kind") == "root", col("weight")))
    list_stats = (
        by_class.agg(F.sum("weight").alias("weight"))
        .groupBy("key")
        .agg(
            F.max(struct("weight", "class"))["class"].alias("largest"),
            ceil(F.max("weight") / _BLOCK_SHINGLES).alias("n_inside"),
            ceil((total_weight - F.max("weight")) / _BLOCK_SHINGLES).alias("n_outside"),
        )
    )
    n_inside = col("n_inside")
    n_outside = col("n_outside")
    node_hash = xxhash64("node")
    in_largest_class = array_contains("classes", col("largest"))
    block = when(in_largest_class, n_outside + pmod(node_hash, n_inside)).otherwise(
        pmod(node_hash, n_outside)
    )
    n_partners = when(in_largest_class, n_outside).otherwise(n_outside + n_inside)
    tile = struct(
        "key",
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
    )
    return (
        postings.join(materialize(list_stats.where("n_outside > 0")), "key")
        .select(
            "key", "node", "root", block.alias("block"), n_partners.alias("n_partners")
        )
        .join(candidate_nodes.select("node", "keys"), "node")
        .withColumn("partner", explode(sequence(lit(0), col("n_partners") - 1)))
        .groupBy(tile.alias("tile"))
        .agg(collect_list(struct("node", "root", "block", "keys")).alias("posted"))
    )


def _match_tiles(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """For each tile with candidates, return their ``members`` and the ``pairs`` as flattened member indices."""

    def match_batch(rows: pa.StructArray) -> dict:
        tiles = zip(rows.field("tile").to_pylist(), rows.field("posted"), strict=True)
        members, pairs = zip(
            *(
                _count_tile_collisions(tile, postings.values, similarity)
                for tile, postings in tiles
            ),
            strict=True,
        )
        return {"members": members, "pairs": pairs}

    schema = "members array<struct<node: long, root: long>>, pairs array<int>"
    return (
        with_computed_columns(tiles, struct("posted", "tile"), match_batch, schema)
        .where(size("pairs") > 0)
        .drop("posted")
    )


def _count_tile_collisions(
    tile: dict, postings: pa.StructArray, similarity: SimilarityConfig
) -> tuple[list[tuple], np.ndarray]:
    """Count collisions for a tile's unconnected pairs and return the candidates, most collisions first."""
    nodes, roots, blocks = (
        postings.field(name).to_numpy() for name in ("node", "root", "block")
    )
    signatures, precedes_key = _build_signatures(postings.field("keys"), tile["key"])
    pair_mask = np.outer(blocks == tile["low"], blocks == tile["high"])
    left, right = np.nonzero(
        np.triu(pair_mask | pair_mask.T, 1) & (roots[:, None] != roots)
    )
    mismatches = np.zeros(len(left), np.int64)
    for start in range(0, similarity.n_coordinates, _MERGE_STEP):
        if not len(left):
            break
        coordinates = slice(start, min(start + _MERGE_STEP, similarity.n_coordinates))
        collisions = signatures[left, coordinates] == signatures[right, coordinates]
        mismatches += (~collisions).sum(axis=1)
        already_covered = (collisions & precedes_key[left, coordinates]).any(axis=1)
        is_candidate = ~already_covered & (
            mismatches <= similarity.n_coordinates - similarity.min_collisions
        )
        left = left[is_candidate]
        right = right[is_candidate]
        mismatches = mismatches[is_candidate]
    member_indices, pairs = np.unique(
        np.column_stack([left, right])[np.argsort(mismatches)].ravel(),
        return_inverse=True,
    )
    return list(
        zip(nodes[member_indices].tolist(), roots[member_indices].tolist(), strict=True)
    ), pairs.astype(np.int32)


def _build_signatures(
    ordered_keys: pa.ListArray, key: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each member's keys indexed by coordinate, and a mask of those it orders before ``key``.

    Coordinates without a shared key get a sentinel that matches no key and no other member there.
    """
    keys = ordered_keys.flatten().to_numpy()
    lengths = ordered_keys.value_lengths().to_numpy()
    member = arrays.owners(lengths)
    coordinate = keys % MAX_COORDINATES
    signatures = np.arange(1, len(lengths) * MAX_COORDINATES + 1).reshape(
        -1, MAX_COORDINATES
    )
    signatures[member, coordinate] = keys
    precedes_key = np.zeros(signatures.shape, bool)
    precedes_key[member, coordinate] = (
        np.arange(len(keys)) < np.flatnonzero(keys == key)[member]
    )
    return signatures, precedes_key


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidates on full shingle sets and return edges between components, one spanning forest per tile."""

    def build_spanning_forests(rows: pa.StructArray) -> dict:
        tiles = zip(rows.field("members"), rows.field("pairs"), strict=True)
        return {
            "links": [
                list(
                    _iter_spanning_forest_edges(
                        members.values, pairs.values, similarity
                    )
                )
                for members, pairs in tiles
            ]
        }

    tiles = (
        candidates.select(
            "tile", "pairs", posexplode("members").alias("place", "member")
        )
        .select(
            "tile",
            "place",
            "member.*",
            when(col("place") == 0, col("pairs")).alias("pairs"),
        )
        .join(texts, "node")
        .groupBy("tile")
        .agg(
            sort_array(collect_list(struct("place", "root", "text"))).alias("members"),
            F.first("pairs", ignorenulls=True).alias("pairs"),
        )
    )
    tile_edges = with_computed_columns(
        tiles,
        struct("members", "pairs"),
        build_spanning_forests,
        "links array<struct<a: long, b: long>>",
    )
    return tile_edges.select(inline("links"))


def _iter_spanning_forest_edges(
    members: pa.StructArray, pairs: pa.Array, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    roots = members.field("root").to_pylist()
    shingle_sets, components = Shingles(
        members.field("text"), similarity.shingle_words
    ).sets(), list(roots)
    for left, right in pairs.to_numpy().reshape(-1, 2).tolist():
        if components[left] != components[right] and similarity.links(
            shingle_sets[left], shingle_sets[right]
        ):
            components = [
                components[left] if component == components[right] else component
                for component in components
            ]
            yield roots[left], roots[right]
