"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from cellferry.llm import near_duplicates
from cellferry.llm.components import find_connected_components
from cellferry.llm.frames import min_per_key
from cellferry.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from cellferry.settings import session_settings
from tests.helpers import get_query_plan, collect_rows
from tests.llm.corpus import (
    ascii_lower,
    replace_random_words,
    create_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
    split_words,
)


def brute_force_near_duplicates(rows, shingle_size):
    doc_words = [split_words(ascii_lower(text)) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in doc_words
    ]
    clusters = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared and 100 * n_shared >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            clusters = [
                clusters[a] if cluster == clusters[b] else cluster
                for cluster in clusters
            ]
    results = Counter()
    for (doc_id, _), shingles, cluster in zip(
        rows, shingle_sets, clusters, strict=True
    ):
        ids = [
            row[0]
            for row, row_cluster in zip(rows, clusters, strict=True)
            if row_cluster == cluster and row[0] is not None
        ]
        results[
            doc_id,
            len(shingles),
            min(ids, default=None),
            doc_id == min(ids, default=None),
        ] += 1
    return results


def test_clusters_near_threshold_match_brute_force_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_BLOCK_SHINGLES", 4000)
    unique_words = [f"w{i}" for i in range(400)]
    texts = [replace_random_words(generate_text(1, 120), i, i % 6) for i in range(90)]
    texts += [
        replace_random_words(
            replace_random_words(generate_text(1, 120), 200 + i % 3, 5), i, 1
        )
        for i in range(30)
    ]
    texts += [" ".join(unique_words[start : start + 100]) for start in range(0, 200, 9)]
    texts += [" ".join(unique_words[300 : 300 + length]) for length in (43, 53)]
    texts += [" ".join(unique_words[::-1][:length]) for length in (42, 53)]
    random.Random(0).shuffle(texts)
    rows = [*with_edge_case_rows([*texts, texts[0].upper(), ""]), (None, texts[5])]
    docs_df = with_conflicting_columns(
        create_df(spark, rows), "kept", "component_id", "keys", "root"
    )
    clustered_df = find_near_duplicates(docs_df, SimilarityConfig(shingle_words=4))
    assert collect_rows(
        clustered_df.select("doc_id", "n_shingles", "component_id", "kept")
    ) == brute_force_near_duplicates(rows, 4)


def test_keeps_exactly_one_row_per_cluster(spark):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    text_c = generate_text(3, 200)
    rows = [
        (5, text_a),
        (2, replace_random_words(text_a, 1, 1)),
        (2, replace_random_words(text_a, 1, 1)),
        (2, replace_random_words(text_a, 2, 1)),
        (None, text_a),
    ]
    rows += [
        (None, text_b),
        (None, replace_random_words(text_b, 1, 1)),
        (5, text_c),
        (7, None),
        (8, ""),
        (9, " "),
        (9, " "),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows), "place", "is_first")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [2, None, 5, 7, 8, 9]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_df(spark, [])).collect() == []


def test_connected_components_map_path_and_star_graphs_to_min_node(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(100, 400)),
        (7, 7),
    ]
    roots = dict(
        find_connected_components(create_df(spark, edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )


def test_join_with_min_per_key_splits_skewed_partition(spark):
    edges_df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS node", "xxhash64(id) AS root"
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    with session_settings(spark, skew_join_settings):
        joined_df = edges_df.join(
            min_per_key(edges_df, "node", col("root").alias("least")), "node"
        )
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_query_plan(joined_df)


def test_min_collisions_is_derived_from_miss_rate():
    assert SimilarityConfig(threshold=1).min_collisions == 128
    assert (
        SimilarityConfig(max_miss_rate=1e-9).min_collisions
        < SimilarityConfig().min_collisions
        == 79
    )
    with pytest.raises(ValueError, match="enough coordinates"):
        SimilarityConfig(n_coordinates=4)


def test_unselected_text_column_is_pruned_before_shuffle(spark):
    no_broadcast_settings = {"spark.sql.autoBroadcastJoinThreshold": -1}
    with session_settings(spark, no_broadcast_settings):
        labels_df = find_near_duplicates(
            create_df(spark, [(1, "a b"), (2, "a b")])
        ).select("doc_id", "component_id")
        shuffle_inputs = re.findall(
            r"\) Exchange\s*\nInput \[\d+\]: (.*)", get_query_plan(labels_df)
        )
        assert shuffle_inputs and not any(
            "text#" in columns for columns in shuffle_inputs
        )
        assert collect_rows(labels_df) == Counter([(1, 1), (2, 1)])
