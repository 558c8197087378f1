import hashlib
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, sha2, spark_partition_id

from orderlens.llm import queries
from orderlens.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
    split_duplicate_candidates,
)
from tests.llm.support import (
    create_documents_df,
    collect_ids_and_texts,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
)
from tests.support import assert_rows

ROWS = [
    *make_edge_case_documents(),
    (1, "Same Text"),
    (3, "sAME tEXT"),
    (None, "same text"),
    (4, "same text "),
    (5, "École A"),
    (6, "École a"),
    (7, "école a"),
    *((100 + i, generate_text(i % 150, 8)) for i in range(200)),
]


def group_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[hashlib.sha256((text or "").encode().lower()).hexdigest()].append(
            (doc_id, text)
        )
    return groups


def winner(members):
    return max(members, key=lambda member: (member[0] is not None, member[0] or 0))


@pytest.mark.parametrize(
    "max_filter_words", [2**20, 1], ids=["roomy filter", "saturated filter"]
)
def test_groups_match_brute_force(spark, max_filter_words):
    expected = [
        (doc_id, winner(members)[0], len(members), doc_id == winner(members)[0], digest)
        for digest, members in group_duplicates(ROWS).items()
        for doc_id, _ in members
    ]
    assert_rows(
        find_exact_duplicate_groups(create_documents_df(spark, ROWS), max_filter_words),
        expected,
    )


def test_keeps_one_complete_row_per_duplicate_group(spark):
    deduplicated = drop_exact_duplicates(create_documents_df(spark, ROWS))
    assert collect_ids_and_texts(deduplicated) == sorted(
        map(winner, group_duplicates(ROWS).values()), key=repr
    )
    assert "Python" not in get_physical_plan(
        deduplicated
    ) and "Arrow" not in get_physical_plan(deduplicated)


def test_nearly_all_unique_rows_bypass_shuffle(spark):
    hashes = spark.range(30_000).select(
        sha2(greatest("id", lit(9_999)).cast("string"), 256).alias("text_sha256")
    )
    candidates, unique_rows = split_duplicate_candidates(hashes)
    assert 10_000 <= candidates.count() < 10_400
    assert "hashpartitioning" not in get_physical_plan(unique_rows)


def test_hot_key_is_distributed_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )
    ids = spark.range(0, 90_000, numPartitions=16)
    docs = ids.selectExpr("id as doc_id", "string(sign(id % 3) * (id div 3)) as text")
    partition_sizes = (
        find_exact_duplicate_groups(docs)
        .select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < 9_000


def test_empty_table(spark):
    assert find_exact_duplicate_groups(create_documents_df(spark, [])).isEmpty()
    assert (
        collect_ids_and_texts(drop_exact_duplicates(create_documents_df(spark, [])))
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_rows(
            queries.exact_dedup(spark, sample_dir),
            connection.sql(queries.EXACT_DEDUP_SQL).fetchall(),
        )
