import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from orderlens.storage.scratch import checkpoint_as_table
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    replace_word,
)
from tests.llm.test_packing import expected_pieces, collect_sequences
from tests.llm.test_tokens import checksum
from tests.support import assert_rows, create_df

FOOTER = generate_text(50, 12)
ITEM = generate_text(51, 30)


@pytest.fixture
def folder(spark, tmp_path):
    create_df(spark, "doc_id bigint, toxic int", [(1, 0), (2, 1)]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    create_df(spark, "item_id bigint, text string", [(0, ITEM)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_changes_only_expected_rows(spark, folder):
    # Document 2 is a synthetic example of toxic text.
    texts = {
        1: f"{generate_text(1, 100)}\n{FOOTER}",
        2: "You worthless idiot.",
        3: f"{generate_text(3, 100)}\n{FOOTER}",
        4: f"{generate_text(1, 100)}\n{FOOTER}",
        5: replace_word(generate_text(3, 100), 50, "other"),
        6: f"{generate_text(6, 100)} {ITEM}",
    }
    expected = [*texts.items(), *make_edge_case_documents()]
    docs = create_documents_df(spark, expected).withColumn(
        "n_chars", length("text").cast("long")
    )
    expected_changes = [
        ([(2, texts[2])], []),
        ([(3, texts[3]), (4, texts[4])], [(3, generate_text(3, 100))]),
        (
            [(5, texts[5]), (9002, ""), (None, None), (9010, generate_text(9010, 70))],
            [],
        ),
        ([(6, texts[6])], []),
    ]
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for (_, stage), (removed_rows, added_rows) in zip(
        filter_stages, expected_changes, strict=True
    ):
        input_dtypes = docs.dtypes
        docs = checkpoint_as_table(stage(spark, docs, folder))
        for row in removed_rows:
            expected.remove(row)
        expected += added_rows
        assert docs.dtypes == input_dtypes
        expected_with_lengths = [
            (doc_id, text, None if text is None else len(text))
            for doc_id, text in expected
        ]
        assert_rows(docs.select("doc_id", "text", "n_chars"), expected_with_lengths)

    packed = packing_stage(spark, docs, folder)
    collect_sequences(packed.collect(), 2048)
    pieces = [
        (*piece[:4], checksum(piece[4])) for piece in expected_pieces(expected, 2048)
    ]
    assert_rows(
        packed.select("doc_id", "piece", "start", "length", "ids_crc32"), pieces
    )


def test_empty_corpus_produces_no_sequences(spark, folder):
    create_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
