import re

from hypothesis import given
from hypothesis import strategies as st

from orderlens.llm import queries
from orderlens.llm.licence_texts import TEMPLATES
from orderlens.llm.licences import scan_licences, summarise_findings
from orderlens.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    read_table_columns,
)
from tests.support import assert_rows

PHRASES = {
    b"under the mit license": "mit",
    b"apache license version 2": "apache-2",
    b"cc by nc": "cc-by-nc",
}
BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]


def expected_base_row(doc_id, text):
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@given(
    st.lists(st.text("abc", min_size=1, max_size=8), min_size=1, max_size=5),
    st.text("abcd", max_size=20),
)
def test_automaton_matches_brute_force(templates, text):
    automaton = SuffixAutomaton([template.encode() for template in templates])
    for end, (state, length) in enumerate(
        automaton.matching_statistics(text.encode()), 1
    ):
        longest_match = next(
            text[start:end]
            for start in range(end + 1)
            if any(text[start:end] in template for template in templates)
        )
        end_positions = [
            (i, pos)
            for i, template in enumerate(templates)
            for pos in range(len(template) + 1)
            if template[:pos].endswith(longest_match)
        ]
        full_matches = [
            i for i in automaton.whole_sequences(state) if len(templates[i]) <= length
        ]
        assert length == len(longest_match)
        assert sorted(automaton.ends(state)) == (end_positions if longest_match else [])
        assert sorted(full_matches) == [
            i for i, template in enumerate(templates) if text[:end].endswith(template)
        ]


def test_base_phrases_match_brute_force_on_edge_cases(spark):
    rows = [
        *make_edge_case_documents(),
        (
            1,
            "Under the MIT license, cc-by-nc CC_BY_NC. under the under the mit license",
        ),
        (
            2,
            "Licensed under the Apache License, Version 2.0 (the License); you may not use this file",
        ),
        (
            3,
            "under the mit licenses, apache license version 20, cc by nc, ends with cc by",
        ),
        (4, "nc " + generate_text(4, 50_000) + " cc by nc sa 4.0"),
    ]
    summary_df = summarise_findings(scan_licences(create_documents_df(spark, rows)))
    assert_rows(
        summary_df.select(*BASE_COLUMNS), [expected_base_row(*row) for row in rows]
    )
    assert_rows(
        summary_df.filter("doc_id > 9000").select("labels", "score").distinct(),
        [("", 0.0)],
    )


def test_distinguishes_each_template_from_similar_licences(spark):
    rows = [
        (doc_id, f"{generate_text(doc_id, 20)} {text} {generate_text(doc_id, 9)}")
        for doc_id, (_, text) in enumerate(TEMPLATES)
    ]
    for row in scan_licences(create_documents_df(spark, rows)).collect():
        template_matches = [
            (finding.label, finding.first_word, finding.end_word)
            for finding in row.findings
            if not finding.is_base
        ]
        assert (template_matches, row.score) == (
            [(TEMPLATES[row.doc_id][0], 20, row.n_words - 9)],
            1,
        )


def test_long_matches_are_chained_in_order_across_edits(spark):
    words = dict(reversed(TEMPLATES))["mit"].split()
    edited = [
        *words[:20],
        "Example",
        "Ltd",
        *words[22:60],
        "(see",
        "below)",
        *words[60:],
    ]
    rows = [
        (1, edited),
        (2, words[45:] + words[:45]),
        (3, [*words[:45], generate_text(3, 100), *words[45:]]),
    ]
    summary_df = summarise_findings(
        scan_licences(
            create_documents_df(
                spark, [(doc_id, " ".join(doc_words)) for doc_id, doc_words in rows]
            )
        )
    )
    chained, reordered, fragmented = summary_df.orderBy("doc_id").collect()
    assert chained.labels == "mit" and 0.95 < chained.score < 1
    assert reordered.labels == fragmented.labels == "" and 0.4 < reordered.score < 0.6


def test_empty_table(spark):
    assert summarise_findings(scan_licences(create_documents_df(spark, []))).isEmpty()


def test_query_matches_brute_force(spark, sample_dir):
    expected = [
        expected_base_row(*row)
        for row in read_table_columns(sample_dir, "documents", "doc_id", "text")
    ]
    assert_rows(queries.licence_scan(spark, sample_dir).select(*BASE_COLUMNS), expected)
