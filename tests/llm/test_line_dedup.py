import os
import random
from collections import defaultdict

import pytest

from orderlens.llm import queries
from orderlens.llm.line_dedup import dedup_lines, drop_repeated_lines
from orderlens.llm.suffix_array import SuffixArray
from orderlens.storage.scratch import Workspace
from tests.llm.support import (
    create_documents_df,
    collect_ids_and_texts,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    read_table_columns,
)
from tests.support import assert_rows, create_df


def brute_force_line_dedup(rows, min_chars=0, min_lines=1):
    """Deduplicate lines by comparing each line-level suffix with all earlier suffixes that share its first line."""
    suffixes_by_first_line = defaultdict(list)
    results = []
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n") if text else [], set()
        for start, line in enumerate(lines):
            longest_match = max(
                (
                    os.path.commonprefix([lines[start:], suffix])
                    for suffix in suffixes_by_first_line[line]
                ),
                key=len,
                default=[],
            )
            if (
                len(longest_match) >= min_lines
                and sum(len(matched_line) + 1 for matched_line in longest_match)
                >= min_chars
                and "".join(longest_match).strip()
            ):
                removed_indices.update(range(start, start + len(longest_match)))
            suffixes_by_first_line[line].append(lines[start:])
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results.append(
            (
                doc_id,
                deduped_text,
                len(lines),
                len(removed_indices),
                sum(i - 1 not in removed_indices for i in removed_indices),
            )
        )
    return results


@pytest.fixture
def many_partitions(configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
        }
    )


def test_suffix_array_and_lcp_match_sorted_suffixes(spark, many_partitions):
    rng = random.Random(0)
    sequences = [
        [0] * 16,
        *(rng.choices(range(3), (6, 2, 1), k=rng.randint(1, 16)) for _ in range(40)),
    ]
    rows = [
        (i, pos, symbol, len(sequence) - pos)
        for i, sequence in enumerate(sequences)
        for pos, symbol in enumerate(sequence)
    ]
    with Workspace(spark, "test") as workspace:
        symbols_df = create_df(
            spark, "n int, position int, rank bigint, remaining int", rows
        )
        suffix_array = SuffixArray.build(symbols_df, ["n"], 16, workspace)
        ranked_suffixes = sorted(
            {
                (row.rank, tuple(sequences[row.n][row.position :]))
                for row in suffix_array.suffixes.collect()
            }
        )
        lcps = sorted(
            suffix_array.with_common_prefix(
                suffix_array.suffixes.select("rank").distinct()
            ).collect()
        )
    suffixes = sorted(
        {
            tuple(sequence[pos:])
            for sequence in sequences
            for pos in range(len(sequence))
        }
    )
    assert [suffix for _, suffix in ranked_suffixes] == suffixes
    assert [row.lcp for row in lcps] == [
        len(os.path.commonprefix(pair)) for pair in zip([(), *suffixes], suffixes)
    ]


@pytest.mark.parametrize(("min_chars", "min_lines"), [(12, 1), (0, 3), (0, 1)])
def test_dedup_lines_matches_brute_force(spark, many_partitions, min_chars, min_lines):
    rng = random.Random(min_chars)
    common_lines = [
        "",
        "}",
        "Yes.",
        "No, né",
        "a long repeated line",
        "another long line",
    ]
    rows = [
        (
            doc_id,
            "\n".join(
                rng.choice([*common_lines, f"u{rng.random()}"])
                for _ in range(rng.randint(1, 25))
            ),
        )
        for doc_id in range(150)
    ]
    rows += [(200 + doc_id, text) for doc_id, text in rows[:20]] + [(-1, "}\n" * 300)]
    result_df = dedup_lines(create_documents_df(spark, rows), min_chars, min_lines)
    assert_rows(
        result_df.selectExpr("* except (spans)", "size(spans)"),
        brute_force_line_dedup(rows, min_chars, min_lines),
    )
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)


def test_handles_edge_cases_and_drops_fully_duplicated_documents(spark):
    line = generate_text(1, 12)
    long_text = "\n".join(
        f"line {i} of a document that is very long indeed" for i in range(20_000)
    )
    cases = [
        (1, f"{line}\nfirst\n", f"{line}\nfirst\n"),
        *[(2, f"twice\n{line}", "twice")] * 2,
        (2, f"{line}\nsame id", "same id"),
        (None, f"{line}\nno id", "no id"),
        (3, long_text, long_text),
        (4, f"new\n{long_text}", "new"),
    ]
    rows = [
        *make_edge_case_documents(),
        *((doc_id, text) for doc_id, text, _ in cases),
        (5, f"{line}\nfirst\n"),
    ]
    expected = [
        *make_edge_case_documents(),
        *((doc_id, expected_text) for doc_id, _, expected_text in cases),
    ]
    assert collect_ids_and_texts(
        drop_repeated_lines(create_documents_df(spark, rows))
    ) == sorted(expected, key=repr)


def test_keeps_only_first_occurrence_of_short_footer(spark):
    footer = "Thank you for reading our page"
    rows = [(doc_id, f"{generate_text(doc_id, 12)}\n{footer}") for doc_id in range(60)]
    expected = [
        rows[0],
        *((doc_id, generate_text(doc_id, 12)) for doc_id in range(1, 60)),
    ]
    assert collect_ids_and_texts(
        drop_repeated_lines(create_documents_df(spark, rows))
    ) == sorted(expected, key=repr)


def test_removes_blank_lines_only_within_duplicate_spans_containing_text(spark):
    gap = "\n" * 6
    cases = [
        (1, f"a{gap}}}{gap}b\n \t\nc", f"a{gap}}}{gap}b\n \t\nc"),
        (2, f"d{gap}e\n \t\nf", f"d{gap}e\n \t\nf"),
        (3, f"g{gap}}}{gap}h", "g\nh"),
        (4, "i\n \t\n}\n\nj", "i\n \t\nj"),
    ]
    result_df = dedup_lines(
        create_documents_df(spark, [(doc_id, text) for doc_id, text, _ in cases])
    )
    assert_rows(
        result_df.select("doc_id", "text"),
        [(doc_id, expected_text) for doc_id, _, expected_text in cases],
    )


def test_empty_table(spark):
    assert dedup_lines(create_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, sample_dir):
    assert_rows(
        queries.line_dedup(spark, sample_dir),
        brute_force_line_dedup(
            read_table_columns(sample_dir, "documents", "doc_id", "text")
        ),
    )
