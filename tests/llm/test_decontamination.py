import numpy as np
import pytest

from orderlens.llm import queries
from orderlens.llm.decontamination import drop_contaminated, flag_contaminated
from orderlens.llm.simhash import HammingIndex, compute_window_fingerprints
from tests.llm.support import (
    create_documents_df,
    collect_ids_and_texts,
    make_edge_case_documents,
    generate_text,
    replace_word,
    read_table_columns,
    tokenize_words,
)
from tests.support import assert_rows, create_df


def create_benchmark_df(spark, items):
    return create_df(spark, "item_id bigint, text string", items)


def embed_in_random_text(seed: int, passage: str) -> str:
    return (
        f"{generate_text(5000 + seed, 25)} {passage} {generate_text(6000 + seed, 25)}"
    )


@pytest.mark.parametrize("widths", [[3, 15], [255], [7, 301]])
def test_window_fingerprints_match_bitwise_majority(widths):
    features = np.random.default_rng(0).integers(
        0, 2**64, 4500, np.uint64
    ) | np.uint64(1)
    bits = (features[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
    for width, fingerprints in zip(
        widths, compute_window_fingerprints(features, widths)
    ):
        bit_counts = np.lib.stride_tricks.sliding_window_view(bits, width, axis=0).sum(
            axis=2
        )
        assert (
            fingerprints.tolist()
            == ((2 * bit_counts > width) << np.arange(64, dtype=np.uint64))
            .sum(axis=1)
            .tolist()
        )


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    indexed_fingerprints = rng.integers(0, 2**64, 300, np.uint64).repeat(2)
    noise = [
        sum(1 << int(bit) for bit in rng.choice(64, n % 14, replace=False))
        for n in range(3000)
    ]
    query_fingerprints = np.tile(indexed_fingerprints, 5) ^ np.array(noise, np.uint64)
    expected = set(
        zip(
            *np.nonzero(
                np.bitwise_count(query_fingerprints[:, None] ^ indexed_fingerprints)
                <= radius
            )
        )
    )
    assert (
        HammingIndex(indexed_fingerprints, radius).search(query_fingerprints)
        == expected
    )


@pytest.mark.parametrize(
    "block_bytes", [2**22, 9000], ids=["one block", "several blocks"]
)
def test_locates_benchmark_items_of_varying_length(spark, block_bytes):
    items = {
        n_words: generate_text(n_words, n_words) for n_words in (*range(5, 40), 400)
    }
    rows = [
        (n_words, embed_in_random_text(n_words, item.upper().replace(" ", ",\n", 2)))
        for n_words, item in items.items()
    ]
    rows += [
        (1000, items[30]),
        (1001, " ".join(items[30].split()[:26])),
        (1002, embed_in_random_text(0, items[30][:110])),
    ]
    flagged = flag_contaminated(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, items.items()),
        block_bytes=block_bytes,
    )
    expected = [(n_words, 1.0, n_words, 25, 25 + n_words) for n_words in items]
    expected += [(1000, 1.0, 30, 0, 30), (1001, 22 / 26, 30, 0, 26)]
    assert_rows(flagged.selectExpr("doc_id", "inline(leaks)"), expected)


def test_flags_edited_items_that_meet_similarity_threshold(spark):
    items = [generate_text(seed, 50 + seed % 30) for seed in range(100)]
    edited_once = [
        replace_word(item, 10 + seed % 30, "changed") for seed, item in enumerate(items)
    ]
    edited_twice = [replace_word(item, 45, "changed") for item in edited_once]
    docs = create_documents_df(
        spark,
        [
            (seed, embed_in_random_text(seed, passage))
            for seed, passage in enumerate(edited_once + edited_twice)
        ],
    )
    leaks = (
        flag_contaminated(docs, create_benchmark_df(spark, enumerate(items)))
        .selectExpr("doc_id", "inline(leaks)")
        .collect()
    )
    assert len(leaks) >= 98
    for leak in leaks:
        n_shingles = len(items[leak.doc_id].split()) - 4
        assert (leak.item_id, leak.similarity) == (
            leak.doc_id,
            (n_shingles - 5) / (n_shingles + 5),
        )


def test_similarity_uses_actual_span_length_for_shorter_and_longer_quotes(spark):
    words = generate_text(1, 100).split()
    with_insertions = [
        [*words[:position], generate_text(2, 8), *words[position:]]
        for position in (50, 90)
    ]
    with_deletions = [words[:position] + words[position + 9 :] for position in (50, 6)]
    quotes = [words[:85], words[15:], *with_insertions, *with_deletions, words[:75]]
    docs = create_documents_df(
        spark,
        [
            (i, embed_in_random_text(i, " ".join(quote)))
            for i, quote in enumerate(quotes)
        ],
    )
    leaks = flag_contaminated(
        docs, create_benchmark_df(spark, [(7, " ".join(words))])
    ).selectExpr("doc_id", "inline(leaks)")
    # When an edit is near either end of the quote, the best-matching span excludes it.
    expected = [
        (0, 81 / 96, 25, 110),
        (1, 81 / 96, 25, 110),
        (2, 92 / 108, 25, 133),
        (3, 86 / 96, 25, 115),
    ]
    assert_rows(
        leaks.drop("item_id"),
        [*expected, (4, 83 / 100, 25, 116), (5, 81 / 96, 31, 116)],
    )


def test_shared_instruction_alone_does_not_flag_document(spark):
    instruction = generate_text(1, 80)
    items = [(i, f"{instruction} {generate_text(100 + i, 8)}") for i in range(30)]
    docs = create_documents_df(
        spark,
        [
            (1, embed_in_random_text(1, instruction)),
            (2, embed_in_random_text(2, items[7][1])),
        ],
    )
    assert_rows(
        flag_contaminated(docs, create_benchmark_df(spark, items)).select(
            "doc_id", "leaks.item_id"
        ),
        [(1, []), (2, [7])],
    )


@pytest.mark.parametrize(
    ("n_before", "n_shared", "n_after"),
    [(0, 20, 40), (40, 20, 0), (70, 80, 70)],
    ids=["before", "after", "within"],
)
def test_detects_question_without_shared_instruction(
    spark, n_before, n_shared, n_after
):
    instruction = generate_text(1, n_shared)
    n_words = n_before + n_after
    questions = [
        [f"q{i}w{position}" for position in range(n_words)] for i in range(200)
    ]
    items = [
        " ".join([*words[:n_before], instruction, *words[n_before:]])
        for words in questions
    ]
    quotes = [
        *map(" ".join, questions),
        instruction,
        " ".join(questions[0][: n_words * 3 // 4]),
    ]
    docs = create_documents_df(
        spark, [(i, embed_in_random_text(i, quote)) for i, quote in enumerate(quotes)]
    )
    leaks = flag_contaminated(
        docs, create_benchmark_df(spark, enumerate(items))
    ).selectExpr("doc_id", "inline(leaks)")
    assert_rows(
        leaks.drop("similarity"), [(i, i, 25, 25 + n_words) for i in range(200)]
    )


def test_flags_verbatim_span_iff_weighted_overlap_meets_threshold(spark):
    items = [
        [*generate_text(1, 20).split(), *(f"q{i}w{position}" for position in range(40))]
        for i in range(200)
    ]
    weights = [1 / (1 + np.log(200))] * 16 + [1] * 40
    spans = list(
        enumerate((start, end) for start in range(56) for end in range(start + 5, 61))
    )
    docs = create_documents_df(
        spark,
        [
            (i, embed_in_random_text(i, " ".join(items[i % 200][start:end])))
            for i, (start, end) in spans
        ],
    )
    flagged = flag_contaminated(
        docs, create_benchmark_df(spark, enumerate(map(" ".join, items)))
    )
    expected = [
        (i, bool(sum(weights[start : end - 4]) >= 0.8 * sum(weights)))
        for i, (start, end) in spans
    ]
    assert_rows(flagged.select("doc_id", "contaminated"), expected)


def test_edge_case_rows(spark):
    item = generate_text(1, 30)
    other_item = generate_text(2, 30)
    items = create_benchmark_df(
        spark,
        [(4, item), (3, item), (None, other_item), (5, None), (6, ""), (7, "One")],
    )
    contaminated_rows = [
        (None, item),
        (9011, other_item),
        (1, item),
        (1, item),
        (2, f"{generate_text(3, 150_000)} {item} {item}"),
    ]
    docs = create_documents_df(spark, make_edge_case_documents() + contaminated_rows)
    expected = [
        (None, [3], [0]),
        (9011, [None], [0]),
        (1, [3], [0]),
        (1, [3], [0]),
        (2, [3], [150_000]),
    ]
    assert_rows(
        flag_contaminated(docs, items).select(
            "contaminated", "doc_id", "leaks.item_id", "leaks.first_word"
        ),
        [
            *((True, *row) for row in expected),
            *((False, doc_id, [], []) for doc_id, _ in make_edge_case_documents()),
        ],
    )
    assert collect_ids_and_texts(drop_contaminated(docs, items)) == sorted(
        make_edge_case_documents(), key=repr
    )


def test_empty_tables(spark):
    rows = [(1, generate_text(1, 30))]
    assert (
        collect_ids_and_texts(
            drop_contaminated(
                create_documents_df(spark, rows), create_benchmark_df(spark, [])
            )
        )
        == rows
    )
    assert flag_contaminated(
        create_documents_df(spark, []), create_benchmark_df(spark, rows)
    ).isEmpty()


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        f" {' '.join(tokenize_words(text))} "
        for (text,) in read_table_columns(sample_dir, "benchmark", "text")
    ]
    rows = read_table_columns(sample_dir, "documents", "doc_id", "text")
    texts = {doc_id: f" {' '.join(tokenize_words(text))} " for doc_id, text in rows}
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert_rows(
        queries.benchmark_decontamination(spark, sample_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
