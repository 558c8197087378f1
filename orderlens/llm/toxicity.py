"""Score documents for toxicity by matching their clauses against a weighted grammar.

A lexicon maps words to grammar tags and assigns a weight to each insulting or violent word. The grammar scales that
weight by the word's context in the clause. A document's evidence is the sum over its clauses, and its score is
1 - exp(-evidence): the probability that at least one clause is a real attack. Scoring requires no shuffle.
"""

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderlens.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    document_id,
    select_with_key,
    sanitize_text,
    anti_join_by_key,
)
from orderlens.llm.toxicity_grammar import (
    FUNCTION_WORDS,
    SEED_WORDS,
    Tag,
    clause_grammar,
)
from orderlens.llm.words import HashIndex, Words, hash_words
from orderlens.llm.workers import Columns, map_batches

THRESHOLD = 0.7

# Words are stemmed by stripping a short suffix, so that the inflections of an insult share their evidence.
SUFFIX_BYTES = (1, 2, 3, 4)
MIN_STEM_BYTES = 3

_CLAUSE_END_TABLE = bytes(byte in b".!?;\n" for byte in range(256))
_TRAILING_PUNCTUATION_TAGS = {ord(","): Tag.PAUSE, ord('"'): Tag.CLOSE_QUOTE}
_CONTEXT_BYTES = 5
_NO_ENTRY = -1


class Lexicon(NamedTuple):
    """Distinct words and stems keyed by hash, each with its `Tag` and its weight as the head word of an attack.

    If several entries match a word, the last one takes precedence.
    """

    keys: np.ndarray
    tags: np.ndarray
    weights: np.ndarray


class Attack(NamedTuple):
    """A matched attack: its head word's lexicon index, its grammar weight, and a hash of the surrounding text."""

    entry: int
    weight: float
    context: int


class Clause(NamedTuple):
    """A matched clause: the index of its text in the batch, its word range within that text, and its attacks."""

    text: int
    first_word: int
    end_word: int
    attacks: list[Attack]


def build_seed_lexicon() -> Lexicon:
    """Build an untrained lexicon from the English word lists."""
    groups = (
        *((tag, 0.0, words) for tag, words in FUNCTION_WORDS.items()),
        *SEED_WORDS,
    )
    words, tags, weights = zip(
        *(
            (word, tag, weight)
            for tag, weight, words in groups
            for word in words.split()
        )
    )
    return Lexicon(hash_words(words), np.array(tags), np.array(weights))


def iter_lexicon_keys(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word positions and lookup keys, first for whole words and then for the stems at each suffix length."""
    yield np.arange(len(words.starts)), words.hashes()
    for suffix_length in SUFFIX_BYTES:
        positions = np.flatnonzero(words.lengths - suffix_length >= MIN_STEM_BYTES)
        yield positions, ~words.hashes(np.maximum(words.lengths - suffix_length, 0))[
            positions
        ]


def _find_attacks(
    words: Words, entries: np.ndarray, tags: np.ndarray, clause: slice
) -> Iterator[Attack]:
    """Yield a clause's attacks by running the grammar over its word tags and adjacent quotes and commas."""
    symbols, words_by_position = [], {}
    for word in zip(
        *(
            column[clause].tolist()
            for column in (entries, tags, words.starts, words.lengths)
        )
    ):
        _, tag, start, length = word
        if words.data[start - 1] == ord('"'):
            symbols.append(Tag.OPEN_QUOTE)
        words_by_position[len(symbols)] = word
        symbols.append(tag)
        if punctuation_tag := _TRAILING_PUNCTUATION_TAGS.get(
            words.data[start + length]
        ):
            symbols.append(punctuation_tag)
    for position, weight in enumerate(clause_grammar().weights_of(Tag.ATTACK, symbols)):
        if weight:
            entry, _, start, length = words_by_position[position]
            context = words.data[
                max(start - _CONTEXT_BYTES, 0) : start + length + _CONTEXT_BYTES
            ]
            yield Attack(entry, weight, zlib.crc32(context))


class Matcher:
    """Matches batches of texts against a lexicon and the clause grammar."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._index = HashIndex(lexicon.keys)
        self._tags = np.append(lexicon.tags, Tag.OTHER)
        self._weights = lexicon.weights

    def clauses(self, texts: pa.Array) -> Iterator[Clause]:
        """Yield the clauses that the grammar accepts, in order."""
        words = Words.of(pc.replace_substring_regex(texts, "[“”„«»]", '"'))
        entries = np.full(len(words.starts), _NO_ENTRY, np.int32)
        for positions, keys in iter_lexicon_keys(words):
            entries[positions] = np.maximum(entries[positions], self._index.find(keys))
        tags = self._tags[entries]

        # Parse only clauses with an insulting or violent word, since the grammar rejects all others.
        delimiter_offsets = np.flatnonzero(
            np.frombuffer(words.data.translate(_CLAUSE_END_TABLE), bool)
        )
        clause_bounds = np.append(
            np.searchsorted(words.starts, delimiter_offsets), len(tags)
        )
        head_positions = np.flatnonzero((tags == Tag.INSULT) | (tags == Tag.HARM))
        for bound_idx in np.unique(
            np.searchsorted(clause_bounds, head_positions, "right")
        ):
            start = clause_bounds[bound_idx - 1]
            end = clause_bounds[bound_idx]
            if attacks := list(_find_attacks(words, entries, tags, slice(start, end))):
                text_idx = words.text_of(start)
                yield Clause(
                    text_idx,
                    start - words.bounds[text_idx],
                    end - words.bounds[text_idx],
                    attacks,
                )

    def score(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
        """Return each text's score and its matched clauses as `(first_word, end_word, evidence)` tuples."""
        evidence = np.zeros(len(texts))
        clauses = [[] for _ in range(len(texts))]
        for clause in self.clauses(texts):
            clause_evidence = sum(
                self._weights[attack.entry] * attack.weight for attack in clause.attacks
            )
            evidence[clause.text] += clause_evidence
            clauses[clause.text].append(
                (clause.first_word, clause.end_word, clause_evidence)
            )
        return 1 - np.exp(-evidence), clauses


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1 and the matched `clauses` per row. The score depends only on the text.

    A clause has `first_word` (zero-based), `end_word` (exclusive) and `evidence`. Each row is scored independently on
    its full text, even if its id is null or duplicated. Null or empty text scores 0. Empty input returns no rows.
    """
    matcher = Matcher(lexicon)
    schema = "doc_id long, score double, clauses array<struct<first_word: long, end_word: long, evidence: double>>"
    texts = docs.select(document_id(), sanitize_text())
    return map_batches(
        texts, lambda batch: (batch["doc_id"], *matcher.score(batch["text"])), schema
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    matcher = Matcher(lexicon)

    def find_toxic_keys(batch: pa.RecordBatch) -> Columns:
        scores, _ = matcher.score(batch["text"])
        return batch.select(KEY_COLUMNS).filter(scores >= threshold).columns

    return anti_join_by_key(
        docs,
        map_batches(
            select_with_key(docs, sanitize_text()), find_toxic_keys, KEY_SCHEMA
        ),
    )
