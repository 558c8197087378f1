import os
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from orderlens.errors import SourceError
from orderlens.llm import queries, tokenizing
from orderlens.llm.token_files import (
    read_token_files,
    build_token_manifest,
    write_token_files,
)
from orderlens.llm.tokenizing import Vocabulary
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    read_table_columns,
)
from tests.support import assert_rows

VOCABULARY = Vocabulary.load()
REFERENCE_TOKENIZER = Tokenizer.from_str(VOCABULARY.definition)

EDGE_CASE_FRAGMENTS = [*"aJs1.,' \n\t ́̌Σİ", "'ll", "<|endoftext|>", "..."]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")).map(
        "".join
    ),
    min_size=1,
    max_size=4,
)


def encode_with_reference(text: str | None, end_id: int) -> list[int]:
    return [
        *REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4"))


def encode_texts(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    token_ids, offsets = vocabulary.encode(pa.array(texts), 1)
    return [token_ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(deadline=None, max_examples=500)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert encode_texts(VOCABULARY, texts) == [
        encode_with_reference(text, 1) for text in texts
    ]


def test_encodes_words_when_cache_limit_is_exceeded(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 0)
    texts = [generate_text(77, 3000), "z" * 500]
    assert (
        encode_texts(VOCABULARY, texts)
        == encode_texts(VOCABULARY, texts)
        == [encode_with_reference(text, 1) for text in texts]
    )


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    path = str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["two  spaces,\n\nthen more ", ""]
    assert encode_texts(Vocabulary.load(path), texts) == [
        [*Tokenizer.from_file(path).encode(text).ids, 1] for text in texts
    ]


def test_token_files_contain_all_rows_in_order_and_match_manifest(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        *make_edge_case_documents(),
        *((-i, generate_text(i, 30)) for i in range(50)),
    ]
    output_dir = str(tmp_path / "ids")
    write_token_files(
        create_documents_df(spark, rows), output_dir, VOCABULARY, end_id=1
    )

    part_files = sorted(Path(output_dir).glob("*.orc"))
    written_rows = [
        (row["doc_id"], row["token_ids"])
        for part_file in part_files
        for row in orc.read_table(part_file).to_pylist()
    ]
    assert len(part_files) > 1
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [doc_id for doc_id, _ in written_rows] == [*non_null_ids, None, None]
    assert sorted(written_rows, key=repr) == sorted(
        ((doc_id, encode_with_reference(text, 1)) for doc_id, text in rows), key=repr
    )
    offsets = accumulate((len(token_ids) for _, token_ids in written_rows), initial=0)
    expected = [
        (doc_id, offset, len(token_ids), checksum(token_ids))
        for (doc_id, token_ids), offset in zip(written_rows, offsets)
    ]
    assert_rows(build_token_manifest(spark, output_dir), expected)


def test_stripes_are_read_in_parallel_and_lookups_prune_by_index_and_bloom_filter(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.files.maxPartitionBytes": "64k",
        }
    )
    output_dir = str(tmp_path / "ids")
    docs_df = create_documents_df(
        spark, [(2 * i, generate_text(i, 10)) for i in range(8000)]
    )
    write_token_files(docs_df, output_dir, VOCABULARY, end_id=1, stripe_bytes=2**16)
    (part_file,) = Path(output_dir).glob("*.orc")
    assert orc.ORCFile(part_file).nstripes > 1
    assert (
        sum(
            size > 0
            for size in read_token_files(spark, output_dir)
            .select("doc_id")
            .rdd.glom()
            .map(len)
            .collect()
        )
        > 1
    )

    def count_matched_and_scanned_rows(doc_id: int) -> tuple[int, int]:
        lookup_df = read_token_files(spark, output_dir, [doc_id])
        n_matched = len(lookup_df.collect())
        scan_node = (
            lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        )
        return n_matched, scan_node.metrics().apply("numOutputRows").value()

    assert count_matched_and_scanned_rows(5000) == (1, 1000)
    assert count_matched_and_scanned_rows(5001) == (0, 0)


def test_empty_table_and_incomplete_output_directory(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, []), str(tmp_path / "ids"), VOCABULARY, end_id=1
    )
    assert build_token_manifest(spark, str(tmp_path / "ids")).isEmpty()
    with pytest.raises(SourceError):
        read_token_files(spark, str(tmp_path))


def test_query_matches_reference_tokenizer(spark, tiny_dir):
    rows = [
        (doc_id, encode_with_reference(text, 1))
        for doc_id, text in sorted(
            read_table_columns(tiny_dir, "documents", "doc_id", "text")
        )
    ]
    offsets = accumulate((len(token_ids) for _, token_ids in rows), initial=0)
    expected = [
        (doc_id, offset, len(token_ids), checksum(token_ids))
        for (doc_id, token_ids), offset in zip(rows, offsets)
    ]
    assert_rows(queries.token_files(spark, tiny_dir), expected)
