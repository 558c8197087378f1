import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from orderlens.llm import chosen_path, jaccard_join, queries
from orderlens.llm.chosen_path import ChosenPath, embed
from orderlens.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_clusters,
    compute_shingle_sets,
)
from orderlens.storage.scratch import Workspace
from tests.llm.support import (
    create_documents_df,
    collect_ids_and_texts,
    make_edge_case_documents,
    generate_text,
    replace_word,
    read_table_columns,
    tokenize_words,
)
from tests.support import assert_rows


def brute_force_clusters(rows):
    """Cluster rows by the exact Jaccard similarity of every pair that shares a shingle. IDs must be unique."""
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in sorted(rows):
        words = tokenize_words(text)
        shingle_sets[doc_id] = (
            {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
            if words
            else {text}
        )
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    n_links = Counter()
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, right_id), n_shared in Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    ).items():
        if 5 * n_shared >= 4 * (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - n_shared
        ):
            n_links.update((left_id, right_id))
            if clusters[left_id] is not clusters[right_id]:
                merged = clusters[left_id] | clusters[right_id]
                clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, min(cluster), len(cluster), n_links[doc_id], doc_id == min(cluster))
        for doc_id, cluster in clusters.items()
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    for _ in range(n_edits):
        text = replace_word(
            text, rng.randrange(len(text.split())), f"edit{rng.randrange(10**6)}"
        )
    return text


@pytest.mark.parametrize(
    "small", [False, True], ids=["default sizes", "tiny buckets and blocks"]
)
def test_edit_chains_dense_clusters_and_shared_passages_match_brute_force(spark, small):
    rng = random.Random(0)
    edit_chain = [generate_text(1, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 1, rng))
    near_duplicates = [
        apply_random_edits(
            generate_text(2, 150), rng.choice([0, 1, 1, 1, 2, 3, 5]), rng
        )
        for _ in range(150)
    ]
    shared_prefix_texts = [
        f"{generate_text(3, 40)} {generate_text(100 + seed, 40)}" for seed in range(100)
    ]
    rows = list(
        zip(
            rng.sample(range(1000), 276),
            edit_chain + near_duplicates + shared_prefix_texts,
        )
    )
    options = (
        {"search": ChosenPath(max_bucket_size=4), "block_nodes": 8} if small else {}
    )
    assert_rows(
        find_near_duplicate_clusters(create_documents_df(spark, rows), **options),
        brute_force_clusters(rows),
    )


def test_dense_cluster_and_templated_pages_skip_pairwise_verification(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_verify_tile", None)
    rng = random.Random(0)
    original = generate_text(1, 200)
    near_duplicates = [original] * 1000 + [
        apply_random_edits(original, 1, rng) for _ in range(2000)
    ]
    templated_pages = [
        f"{generate_text(2, 100)} {generate_text(10 + seed, 30)}"
        for seed in range(3000)
    ]
    clusters = find_near_duplicate_clusters(
        create_documents_df(spark, enumerate(near_duplicates + templated_pages))
    )
    assert_rows(
        clusters.groupBy("class_size", "n_links").count(),
        [(3000, 2999, 3000), (1, 0, 3000)],
    )


def test_recalls_pairs_at_threshold_and_rejects_pairs_below(spark):
    # Replacing one word gives a Jaccard similarity of 40/50 for a 49-word text and 39/49 for a 48-word text.
    originals = [generate_text(seed, 49 if seed < 1000 else 48) for seed in range(1200)]
    rows = [
        *enumerate(originals),
        *(
            (2000 + i, replace_word(text, 20, "other"))
            for i, text in enumerate(originals)
        ),
    ]
    duplicates = (
        find_near_duplicate_clusters(create_documents_df(spark, rows))
        .filter("not kept")
        .collect()
    )
    assert len(duplicates) >= 995
    assert all(
        row.class_id == row.doc_id - 2000 < 1000 and row.n_links == 1
        for row in duplicates
    )


def test_candidate_groups_are_unchanged_when_broadcast_limit_is_exceeded(
    spark, monkeypatch
):
    rng = random.Random(0)
    near_duplicates = [
        apply_random_edits(generate_text(1, 150), 1, rng) for _ in range(60)
    ]
    shared_prefix_texts = [
        f"{generate_text(2, 40)} {generate_text(100 + seed, 60)}" for seed in range(100)
    ]
    rows = [
        (node, *embed(shingles))
        for node, shingles in enumerate(
            compute_shingle_sets(pa.array(near_duplicates + shared_prefix_texts))
        )
    ]
    signatures = spark.createDataFrame(
        rows, "node long, signature binary, sketch binary"
    )

    def collect_candidate_groups():
        with Workspace(spark, "search") as workspace:
            return sorted(
                ChosenPath(max_bucket_size=40)
                .candidate_groups(signatures, workspace)
                .collect()
            )

    broadcast_groups = collect_candidate_groups()
    monkeypatch.setattr(chosen_path, "MAX_BROADCAST_KEYS", 0)
    assert collect_candidate_groups() == broadcast_groups
    assert {row.node for row in broadcast_groups} == set(range(60))


def test_higher_recall_requires_more_runs():
    assert (
        ChosenPath(recall=0.5).n_runs()
        < ChosenPath(recall=0.9).n_runs()
        < ChosenPath(recall=0.999).n_runs()
    )
    with pytest.raises(ValueError):
        ChosenPath(recall=1).n_runs()


def test_edge_case_rows(spark):
    edge_cases = make_edge_case_documents()
    duplicates = [
        (9100, "ONE!"),
        (9101, edge_cases[6][1] + " more"),
        (None, generate_text(9011, 70)),
    ]
    docs = create_documents_df(spark, edge_cases + duplicates)
    expected = [
        *((doc_id, 9001, 3, 2, doc_id == 9001) for doc_id in (9001, 9002, None)),
        *((doc_id, doc_id, 1, 0, True) for doc_id in (9003, 9004, 9006, None, 9011)),
        *((doc_id, doc_id, 2, 1, True) for doc_id in (9005, 9007, 9010, 9010, 9011)),
        *(
            (doc_id, cluster_id, 2, 1, False)
            for doc_id, cluster_id in ((9100, 9005), (9101, 9007), (None, 9011))
        ),
    ]
    assert_rows(find_near_duplicate_clusters(docs), expected)
    assert collect_ids_and_texts(drop_near_duplicates(docs)) == sorted(
        set(edge_cases) - {(9002, ""), (None, None)}, key=repr
    )


def test_empty_table(spark):
    assert (
        collect_ids_and_texts(drop_near_duplicates(create_documents_df(spark, [])))
        == []
    )


def test_query_matches_brute_force(spark, sample_dir):
    assert_rows(
        queries.jaccard_join(spark, sample_dir),
        brute_force_clusters(
            read_table_columns(sample_dir, "documents", "doc_id", "text")
        ),
    )
