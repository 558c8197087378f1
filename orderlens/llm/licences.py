"""Detect licence text in documents.

A single generalised suffix automaton indexes the words of all templates. Each document is streamed through it to
find the longest matching run ending at each word. Maximal runs of sufficient length are chained in template order,
and a chain that covers enough of its template becomes a finding. This tolerates substituted names and reflowed lines.
The scan reads each document once and needs no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
)

from orderlens.llm.corpus import document_id, sanitize_text
from orderlens.llm.licence_texts import BASE_PHRASES, TEMPLATES
from orderlens.llm.suffix_automaton import SuffixAutomaton
from orderlens.llm.words import HashIndex, Words, find_true_runs
from orderlens.llm.workers import Columns, map_batches

MIN_COVERAGE = 0.8

# Shorter runs match ordinary prose by chance. Runs more than MAX_GAP_WORDS apart belong to different chains.
MIN_RUN_WORDS = 3
MAX_GAP_WORDS = 30

# Shorter templates are just licence names, where every word matters, so they must match exactly.
MIN_INEXACT_WORDS = 12

_SCHEMA = """doc_id long, n_words long, score double,
    findings array<struct<first_word: long, end_word: long, label: string, coverage: double, is_base: boolean>>"""

LabelledTexts = Sequence[tuple[str, str]]


class _MatchRun(NamedTuple):
    """Consecutive words shared by a document and a template, located by their end offset in each."""

    end: int
    template_end: int
    length: int


class _MatchChain(NamedTuple):
    """The matched word count and document span of runs that occur in the same order in document and template."""

    covered: int
    start: int
    end: int


def _find_best_chains(runs: list[_MatchRun]) -> list[_MatchChain]:
    """Return the highest-coverage chain ending at each run. Expects one template's runs in document order."""
    chains: list[_MatchChain] = []
    for i, run in enumerate(runs):
        best = _MatchChain(run.length, run.end - run.length, run.end)
        for j in range(i - 1, -1, -1):
            prev_run = runs[j]
            if run.end - run.length - prev_run.end > MAX_GAP_WORDS:
                break
            gain = min(
                run.length,
                run.end - prev_run.end,
                run.template_end - prev_run.template_end,
            )
            if gain > 0:
                best = max(
                    best,
                    _MatchChain(chains[j].covered + gain, chains[j].start, run.end),
                )
        chains.append(best)
    return chains


class _LicenceScanner:
    """Match documents against a suffix automaton of phrases and templates, indexed in that order."""

    def __init__(
        self, phrases: LabelledTexts, templates: LabelledTexts, min_coverage: float
    ) -> None:
        self._labels, texts = zip(*phrases, *templates)
        words = Words.by_ascii_rules(pa.array(texts))
        vocabulary, tokens = np.unique(words.hashes(), return_inverse=True)
        self._vocabulary = HashIndex(vocabulary)
        self._automaton = SuffixAutomaton(
            [tokens[start:end].tolist() for start, end in words.ranges()]
        )
        self._sizes = np.diff(words.bounds).tolist()
        self._n_phrases = len(phrases)
        self._min_coverage = min_coverage

    def __call__(self, batch: pa.RecordBatch) -> Columns:
        words = Words.by_ascii_rules(batch["text"])
        tokens = self._vocabulary.find(words.hashes())
        scores, findings = zip(
            *(self._scan(tokens[start:end]) for start, end in words.ranges())
        )
        return batch["doc_id"], np.diff(words.bounds), scores, findings

    def _runs(self, tokens: np.ndarray) -> Iterator[tuple[int, _MatchRun]]:
        """Yield (template id, run) for exact matches and sufficiently long maximal runs, in document order."""
        # Out-of-vocabulary words reset the automaton to its root, so only the spans between them need scanning.
        starts, ends = find_true_runs(tokens >= 0)
        long_enough = ends - starts >= min(MIN_RUN_WORDS, *self._sizes)
        for start, stop in zip(
            starts[long_enough].tolist(), ends[long_enough].tolist()
        ):
            statistics = self._automaton.matching_statistics(
                tokens[start:stop].tolist()
            )
            for end, ((state, length), (_, next_length)) in enumerate(
                pairwise([*statistics, (0, 0)]), start + 1
            ):
                for template_id in self._automaton.whole_sequences(state):
                    if (size := self._sizes[template_id]) <= length:
                        yield template_id, _MatchRun(end, size, size)
                if length >= max(MIN_RUN_WORDS, next_length):
                    for template_id, template_end in self._automaton.ends(state):
                        if (
                            template_id >= self._n_phrases
                            and self._sizes[template_id] >= MIN_INEXACT_WORDS
                        ):
                            yield template_id, _MatchRun(end, template_end, length)

    def _scan(self, tokens: np.ndarray) -> tuple[float, list[tuple]]:
        """Return a document's highest template coverage and its findings."""
        findings, runs_by_template = [], defaultdict(list)
        for template_id, run in self._runs(tokens):
            if template_id < self._n_phrases:
                findings.append(
                    (
                        run.end - run.length,
                        run.end,
                        self._labels[template_id],
                        1.0,
                        True,
                    )
                )
            else:
                runs_by_template[template_id].append(run)
        chains = [
            (
                chain.covered,
                chain.covered / self._sizes[template_id],
                chain,
                self._labels[template_id],
            )
            for template_id, template_runs in runs_by_template.items()
            for chain in _find_best_chains(template_runs)
        ]
        score = (
            1.0
            if findings
            else max((coverage for _, coverage, _, _ in chains), default=0.0)
        )

        # Related licences share most of their wording, so assign each passage to the one matching the most words.
        assigned = np.zeros(len(tokens), bool)
        for _, coverage, chain, label in sorted(chains, reverse=True):
            if (
                coverage >= self._min_coverage
                and assigned[chain.start : chain.end].mean() <= 0.5
            ):
                assigned[chain.start : chain.end] = True
                findings.append((chain.start, chain.end, label, coverage, False))
        return score, sorted(findings)


def scan_licences(
    docs: DataFrame,
    phrases: LabelledTexts = BASE_PHRASES,
    templates: LabelledTexts = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Scan for licence text and return `doc_id`, `n_words`, `score` and `findings` for each row.

    A finding has `first_word` (zero-based), `end_word` (exclusive), `label`, template `coverage` and `is_base`.
    Every occurrence of one of the `phrases` is a base finding, even inside another finding. `score` is the highest
    coverage of any phrase or template, even if below `min_coverage`. Tokenisation lowercases A to Z and splits on
    non-alphanumeric ASCII characters.

    Each row is scanned in full and independently, even if its id is null or duplicated. Null or empty text has no
    words, no findings and a score of 0. Other columns are ignored. Empty input returns no rows.
    """
    return map_batches(
        docs.select(document_id(), sanitize_text()),
        _LicenceScanner(phrases, templates, min_coverage),
        _SCHEMA,
    )


def _format_labels(findings: Column) -> Column:
    return array_join(array_sort(array_distinct(findings["label"])), ",")


def summarise_findings(scan_results: DataFrame) -> DataFrame:
    """Flatten scan results into base phrase counts, first and last start offsets, and sorted comma-separated labels."""
    base_findings = F.filter("findings", lambda finding: finding["is_base"])
    return scan_results.select(
        "doc_id",
        "n_words",
        F.size(base_findings).cast("long").alias("n_base"),
        array_min(base_findings["first_word"]).alias("first_word"),
        array_max(base_findings["first_word"]).alias("last_word"),
        _format_labels(base_findings).alias("base_labels"),
        _format_labels(col("findings")).alias("labels"),
        "score",
    )
