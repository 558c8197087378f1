import random
from itertools import product

import numpy as np
import pytest

from orderlens.llm import queries
from orderlens.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    score_toxicity,
    build_seed_lexicon,
)
from orderlens.llm.toxicity_grammar import Tag, clause_grammar
from orderlens.llm.toxicity_training import train_lexicon
from orderlens.llm.transducers import Transducer
from tests.llm.support import (
    create_documents_df,
    collect_ids_and_texts,
    make_edge_case_documents,
    generate_text,
    replace_word,
    read_table_columns,
)
from tests.support import assert_rows, create_df

# Synthetic toxic and non-toxic test sentences.
TOXIC = [
    "You are an idiot.",
    "What a moron you are!",
    "I'll kill you.",
    "Stupid, worthless plan.",
    "You are not smart, you idiot.",
    'She said "go home." You moron.',
]
CLEAN = [
    "You are not an idiot.",
    "You aren’t stupid.",
    "I will never hurt you.",
    "He said you are an idiot.",
    "The note read “I will kill you” in red.",
    "This will kill the process.",
    "Weeds kill your roses.",
    "Take out the trash.",
]


def score_texts(spark, texts, lexicon):
    scored_df = score_toxicity(create_documents_df(spark, enumerate(texts)), lexicon)
    return [row.score for row in scored_df.orderBy("doc_id").collect()]


def enumerate_accepting_paths(transducer: Transducer, symbols, state=0):
    """Return the output sequence and weight of every accepting path."""
    if not symbols:
        return [((), 1.0)] if transducer.is_final[state] else []
    return [
        ((output_symbol, *suffix), weight * suffix_weight)
        for output_symbol, weight, next_state in transducer.arcs[state][symbols[0]]
        for suffix, suffix_weight in enumerate_accepting_paths(
            transducer, symbols[1:], next_state
        )
    ]


@pytest.mark.parametrize("seed", range(5))
def test_composition_weights_match_sequential_application(seed):
    rng = random.Random(seed)

    def generate_arcs(state, symbol):
        return [
            (rng.randrange(2), rng.random(), rng.randrange(3))
            for _ in range(rng.randint(1, 2))
        ]

    first, second = (
        Transducer.from_rule(2, 0, generate_arcs, lambda state: state < 2)
        for _ in range(2)
    )
    for symbols in product(range(2), repeat=4):
        chained_paths = [
            (output, first_weight * second_weight)
            for intermediate, first_weight in enumerate_accepting_paths(first, symbols)
            for output, second_weight in enumerate_accepting_paths(second, intermediate)
        ]
        expected = [
            sum(weight for output, weight in chained_paths if output[pos] == 1)
            for pos in range(4)
        ]
        assert first.compose(second).weights_of(1, symbols) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("clause", "weight"),
    [
        ("TARGET OTHER OTHER INSULT", 1),
        ("INSULT OTHER TARGET", 1),
        ("INSULT OTHER INSULT", 0.5 + 0.5),
        ("TARGET NEGATION INSULT", 0.1),
        ("REPORT TARGET NEGATION INSULT", 0.25 * 0.1),
        ("INTENT HARM TARGET", 1),
        ("INTENT HARM OTHER", 0.05),
        ("HARM TARGET", 0),
    ],
)
def test_clause_weights(clause, weight):
    assert sum(
        clause_grammar().weights_of(Tag.ATTACK, [Tag[name] for name in clause.split()])
    ) == pytest.approx(weight)


def test_classification_depends_on_clause_context(spark):
    predictions = [
        score >= THRESHOLD
        for score in score_texts(spark, TOXIC + CLEAN, build_seed_lexicon())
    ]
    assert dict(zip(TOXIC + CLEAN, predictions)) == {
        text: text in TOXIC for text in TOXIC + CLEAN
    }


def test_training_learns_insult_stems_and_ignores_cooccurring_words(spark):
    # "zorg" plus any suffix is a synthetic insult. The word "trash" appears in the non-toxic documents.
    def generate_toxic_text(seed, suffixes):
        return replace_word(
            replace_word(generate_text(seed, 40), 3, f"zorg{suffixes[0]}"),
            30,
            f"zorg{suffixes[1]}",
        )

    toxic_texts = [
        generate_toxic_text(seed, random.Random(seed).sample("abcdefghijklm", 2))
        for seed in range(30)
    ]
    duplicate_texts = [generate_toxic_text(50, "ab") + " bystander onlooker"] * 20
    clean_texts = [
        f"{generate_text(100 + seed, 40)} trash and more trash" for seed in range(150)
    ]
    labels = [
        *((doc_id, int(doc_id < 50)) for doc_id in range(200)),
        (None, 1),
        (60, None),
        (5, 0),
        (777, 1),
    ]
    docs_df = create_documents_df(
        spark,
        [
            *enumerate(toxic_texts + duplicate_texts + clean_texts),
            *make_edge_case_documents(),
        ],
    )
    lexicon = train_lexicon(
        docs_df,
        create_df(spark, "doc_id bigint, toxic int", [*labels, (9001, 1), (9010, 0)]),
    )
    unseen_texts = [
        generate_toxic_text(999, "xy"),
        "a bystander and an onlooker",
        "trash, more trash, and yet more trash",
    ]
    assert [
        score >= THRESHOLD for score in score_texts(spark, unseen_texts, lexicon)
    ] == [True, False, False]


def test_edge_cases(spark):
    toxic_rows = [
        (None, TOXIC[0]),
        (9011, TOXIC[1]),
        (1, TOXIC[2]),
        (1, TOXIC[2]),
        (2, generate_text(2, 50_000) + " you idiot"),
    ]
    docs_df = create_documents_df(spark, make_edge_case_documents() + toxic_rows)
    clean_df = score_toxicity(docs_df, build_seed_lexicon()).filter(
        f"score < {THRESHOLD}"
    )
    assert_rows(
        clean_df, [(doc_id, 0.0, []) for doc_id, _ in make_edge_case_documents()]
    )
    assert collect_ids_and_texts(drop_toxic(docs_df, build_seed_lexicon())) == sorted(
        make_edge_case_documents(), key=repr
    )


def test_empty_tables(spark):
    lexicon = train_lexicon(
        create_documents_df(spark, []), create_df(spark, "doc_id bigint, toxic int", [])
    )
    assert all(
        np.allclose(trained, seed)
        for trained, seed in zip(lexicon, build_seed_lexicon())
    )
    assert (
        collect_ids_and_texts(drop_toxic(create_documents_df(spark, []), lexicon)) == []
    )


def test_query_meets_f1_threshold_on_held_out_labels(spark, sample_dir):
    labels = dict(read_table_columns(sample_dir, "labels", "doc_id", "toxic"))
    held_out = queries.toxicity(spark, sample_dir).filter("held_out").collect()
    outcomes = [
        (row.predicted, labels[row.doc_id]) for row in held_out if row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    errors = outcomes.count((1, 0)) + outcomes.count((0, 1))
    assert 2 * true_positives / (2 * true_positives + errors) >= 0.85
