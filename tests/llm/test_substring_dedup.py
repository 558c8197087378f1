import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm import queries
from orderlens.llm.collection_bwt import CollectionBwt
from orderlens.llm.substring_dedup import remove_repeated_substrings
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    read_table_columns,
)
from tests.support import assert_rows


def brute_force_substring_dedup(rows, window):
    """Count all byte windows, remove repeated ones and yield each row's ID, size, removed span count and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    hashes_by_doc = [
        [hash(text[start : start + window]) for start in range(len(text) - window + 1)]
        for text in texts
    ]
    hash_counts = Counter(
        window_hash for doc_hashes in hashes_by_doc for window_hash in doc_hashes
    )
    for (doc_id, _), text, doc_hashes in zip(rows, texts, hashes_by_doc):
        duplicate_mask = np.zeros(len(text), bool)
        for start in (
            start
            for start, window_hash in enumerate(doc_hashes)
            if hash_counts[window_hash] > 1
        ):
            duplicate_mask[start : start + window] = True
        n_spans = int(np.diff(duplicate_mask, prepend=False, append=False).sum() // 2)
        yield doc_id, len(text), n_spans, np.frombuffer(text, np.uint8)[
            ~duplicate_mask
        ].tobytes()


def assert_matches_brute_force(spark, rows, window, **options):
    result_df = remove_repeated_substrings(
        create_documents_df(spark, rows), window, **options
    )
    assert_rows(
        result_df.selectExpr("doc_id", "n_bytes", "size(spans)", "kept"),
        brute_force_substring_dedup(rows, window),
    )


@settings(deadline=None)
@given(
    st.lists(st.text("ab\x00", max_size=12).map(str.encode), min_size=1, max_size=8),
    st.sampled_from([1, 4, 300]),
)
def test_bwt_matches_sorted_suffixes(tmp_path_factory, strings, depth):
    scratch_dir = tmp_path_factory.mktemp("rounds")
    offsets = np.array(list(accumulate(map(len, strings), initial=0)))
    transform = CollectionBwt.build(
        b"".join(strings), offsets, depth, scratch_dir.as_uri()
    )
    suffixes = sorted(
        (string[pos:], i, pos)
        for i, string in enumerate(strings)
        for pos in range(len(string) + 1)
    )
    suffix_texts = [suffix for suffix, _, _ in suffixes]
    assert transform.bwt.tolist() == [
        strings[i][pos - 1] if pos else 0xFF for _, i, pos in suffixes
    ]
    assert transform.lcp.tolist() == [
        min(len(os.path.commonprefix(pair)), depth)
        for pair in zip([b"", *suffix_texts], suffix_texts)
    ]
    assert transform.suffix_starts().tolist() == [
        offsets[i] + pos for _, i, pos in suffixes
    ]
    assert not list(scratch_dir.iterdir())


@pytest.mark.parametrize(
    "max_group_fragments", [1024, 2], ids=["small groups", "divided groups"]
)
def test_repetitive_texts(spark, max_group_fragments):
    rng = random.Random(1)
    parts = ["a", "b", "é", "ab" * 9, "a passage that many share"]
    rows = [
        (doc_id, "".join(rng.choices(parts, (9, 9, 4, 1, 1), k=rng.randint(0, 60))))
        for doc_id in range(300)
    ]
    assert_matches_brute_force(spark, rows, 24, max_group_fragments=max_group_fragments)


def test_window_boundaries_and_edge_cases(spark):
    passage = "".join(random.Random(0).choices("abcdefgh", k=1200))
    rows = [
        *make_edge_case_documents(),
        (1, f"1{passage[:400]}1"),
        (None, passage[:400]),
        (2, f"2{passage[400:799]}2"),
        (3, f"3{passage[400:799]}3"),
        (4, passage[800:1000]),
        (5, passage[1000:]),
        (6, passage[800:]),
        (7, "x" * 400),
        (8, "y" * 401),
        (9, "z" * 50_000),
        (10, f"{generate_text(1, 100)} within one text {generate_text(1, 100)}"),
        (11, generate_text(1299, 400)),
    ]
    assert_matches_brute_force(spark, rows, 400)


def test_empty_table(spark):
    assert remove_repeated_substrings(create_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, sample_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            n_spans,
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, n_bytes, n_spans, deduped_bytes in brute_force_substring_dedup(
            read_table_columns(sample_dir, "documents", "doc_id", "text"), 400
        )
    ]
    assert_rows(queries.substring_dedup(spark, sample_dir), expected)
