import random
from collections import defaultdict
from itertools import combinations

import pytest

from reelrank.llm import linking
from reelrank.llm.components import connected_components
from reelrank.llm.minhash import JaccardSimilarity
from reelrank.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from reelrank.llm.prefix_filter import group_by_rare_shingles
from reelrank.sources.tables import create_small_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    perturb_text,
    find_connected_components,
    generate_text,
    shingle_set,
    words,
)


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    shingles = {
        doc_id: shingle_set(text) for doc_id, text in rows if doc_id is not None
    }
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingles.items(), 2)
        if (overlap := len(a & b)) and 100 * overlap >= 75 * (len(a) + len(b) - overlap)
    ]
    component_ids = find_connected_components(shingles, edges)
    return [
        (
            doc_id,
            len(shingle_set(text)),
            component_ids.get(doc_id),
            component_ids.get(doc_id) == doc_id,
        )
        for doc_id, text in rows
    ]


def test_handles_thresholds_transitive_matches_short_texts_and_edge_cases(spark):
    tokens = words(4, 300)
    rows = [
        *EDGE_CASE_ROWS,
        (1, " ".join(tokens[:16])),
        (2, " ".join(tokens[:13])),
        (3, " ".join(tokens[100:115])),
        (4, " ".join(tokens[100:112])),
        *(
            (10 + step, " ".join(tokens[150 + 5 * step : 200 + 5 * step]))
            for step in range(12)
        ),
        (30, "ALONE\n"),
        (31, "alone too"),
        (32, ""),
        (33, LONG_TEXT[:-50_000]),
    ]
    expected = brute_force_clusters(rows)
    known_components = {2: 1, 4: 4, 21: 10, 30: -4, 31: 31, 32: 32, 33: -7}
    assert {
        row[0]: row[2] for row in expected if row[0] in known_components
    } == known_components
    assert_same_rows(find_near_duplicates(documents(spark, rows)), expected)


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    template = words(7, 150)
    tile_counts = []
    original_remaining_tiles = linking._remaining_tiles

    def make_page(seed: int, num_extra_words: int) -> str:
        return " ".join(
            [*template, *(f"{word}{seed}" for word in words(seed, num_extra_words))]
        )

    def spy(pooled_df, block_rows):
        tile_counts.append(original_remaining_tiles(pooled_df, block_rows).count())
        return original_remaining_tiles(pooled_df, block_rows)

    monkeypatch.setattr(linking, "_remaining_tiles", spy)
    rows = [(seed, make_page(seed, 40 + seed % 5)) for seed in range(400)]
    rows += [
        (1000 + seed, make_page(seed, 20) + f" {generate_text(-seed, 20)}")
        for seed in range(0, 400, 9)
    ]
    rows += [(2000, make_page(2000, 8))]
    expected = brute_force_clusters(rows)
    assert 100 < sum(not is_kept for *_, is_kept in expected) < 200
    assert_same_rows(
        find_near_duplicates(documents(spark, rows), block_rows=8), expected
    )
    assert 0 < tile_counts[0] < 4 * len(rows)


def test_prefix_filter_has_no_false_negatives(spark):
    rng, tokens = random.Random(0), words(9, 60)
    spans = ((rng.randrange(12), rng.randrange(30, 60)) for _ in range(150))
    rows = [
        (n, perturb_text(" ".join(tokens[slice(*span)]), n, n % 2))
        for n, span in enumerate(spans)
    ]
    texts_df = create_small_df(spark, rows, "id bigint, text string")
    groups_by_doc = defaultdict(dict)
    for group, doc_id, is_probe_only in group_by_rare_shingles(
        texts_df, JaccardSimilarity()
    ).collect():
        groups_by_doc[doc_id][group] = is_probe_only
    shingles = {doc_id: shingle_set(text) for doc_id, text in rows}
    similar_pairs = [
        (groups_by_doc[left_id], groups_by_doc[right_id])
        for left_id, right_id in combinations(shingles, 2)
        if 4 * len(shingles[left_id] & shingles[right_id])
        >= 3 * len(shingles[left_id] | shingles[right_id])
    ]
    assert len(similar_pairs) > 500
    assert all(
        any(not (a[group] and b[group]) for group in a.keys() & b)
        for a, b in similar_pairs
    )


def test_oversized_buckets_preserve_all_matches(spark, like_a_cluster, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "300"})
    base_text = generate_text(5, 150)
    rows = [
        (doc_id, perturb_text(base_text, doc_id, 1 + doc_id % 6))
        for doc_id in range(70)
    ]
    rows += [
        (100 + doc_id, perturb_text(text, -doc_id, 3)) for doc_id, text in rows[5::6]
    ]
    rows += [(200 + i, rows[4][1]) for i in range(40)] + [rows[7]] * 50
    expected = brute_force_clusters(rows)
    assert 5 < len({row[2] for row in expected}) < 50
    assert_same_rows(
        find_near_duplicates(documents(spark, rows), block_rows=4), expected
    )


def test_rows_with_duplicate_ids_are_clustered_by_text(spark):
    text_a = generate_text(6, 200)
    text_b = generate_text(7, 200)
    text_c = generate_text(8, 200)
    rows = [
        (1, text_a),
        (2, text_b),
        (3, perturb_text(text_a, 0, 2)),
        (3, perturb_text(text_b, 0, 2)),
    ]
    rows += [(3, text_c), (3, text_c), (4, perturb_text(text_c, 0, 2))]
    docs = documents(spark, rows)
    assert_same_rows(
        find_near_duplicates(docs).select("doc_id", "component_id"),
        [(1, 1), (2, 2), (3, 1), (3, 2), (3, 3), (3, 3), (4, 3)],
    )
    expected_df = documents(spark, [(1, text_a), (2, text_b), (3, text_c)])
    assert_same_rows(drop_near_duplicates(docs), expected_df)


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "links_per_task", [1000, 12], ids=["one step", "several steps"]
)
def test_connected_components_on_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(0)
    path = rng.sample(range(1000), 60)
    edges = [
        *zip(path, path[1:]),
        *((2000, leaf) for leaf in range(1900, 1990)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(3000, 3050), rng.randrange(3000, 3050)) for _ in range(30)
    ] * 2
    non_loop_edges = [edge for edge in edges if edge[0] != edge[1]]
    expected = find_connected_components(
        {node for edge in non_loop_edges for node in edge}, non_loop_edges
    )
    edges_df = create_small_df(spark, edges, "left bigint, right bigint")
    components_df = connected_components(edges_df, links_per_task)
    label_by_min_node = {
        expected[row.component]: row.component for row in components_df.collect()
    }
    assert_same_rows(
        components_df,
        [(node, label_by_min_node[min_node]) for node, min_node in expected.items()],
    )
