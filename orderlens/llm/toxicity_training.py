"""Train the toxicity lexicon on labelled documents, keeping the grammar fixed.

The first pass finds candidate insults, in any language, by counting the toxic and clean documents that contain each
word and stem. The second pass runs the grammar with those candidates. High-confidence candidates get the prior weight
of a known insult and the rest get zero. All weights are then fitted jointly to the labels.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from orderlens.functions.measures import total
from orderlens.llm.corpus import document_id, sanitize_text
from orderlens.llm.toxicity import (
    Lexicon,
    Matcher,
    iter_lexicon_keys,
    build_seed_lexicon,
)
from orderlens.llm.toxicity_grammar import INSULT_WEIGHT, Tag
from orderlens.llm.words import Words, sorted_distinct
from orderlens.llm.workers import Columns, map_batches
from orderlens.storage.scratch import Workspace

# Maximum number of labelled documents to train on, sampled by a hash of their ids.
MAX_TRAINING_DOCS = 50_000

# The prior odds that a word or stem is an insult, and the assumed probability that a document containing an insult
# is toxic.
_PRIOR_ODDS = 1e-3
_TOXIC_SHARE = 0.95

# Minimum posterior odds to become a candidate with zero prior weight, or with the prior weight of a known insult.
_MIN_ODDS = 0.25
_CONFIDENT_ODDS = 10

# Pseudo-count: an entry's prior weight counts as this many observations.
_PRIOR_STRENGTH = 1.0
_CONVERGENCE_TOLERANCE = 1e-3
_NEGLIGIBLE_WEIGHT = 0.2

_MATCHES_SCHEMA = (
    "toxic int, attacks array<struct<entry: int, weight: double, context: long>>"
)


def _draw_sample(docs: DataFrame, labels: DataFrame, max_docs: int) -> DataFrame:
    valid = labels.select(
        document_id(), (col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    sampled = (
        valid.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_docs)
    )
    labelled = docs.select(document_id(), sanitize_text()).join(
        broadcast(sampled), "doc_id"
    )
    return (
        labelled.groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .drop("doc_id")
        .distinct()
    )


def _count_keys(batch: pa.RecordBatch) -> Columns:
    """Count the toxic and clean documents that contain each word and stem in the batch."""
    words = Words.of(batch["text"])
    positions, keys = map(np.concatenate, zip(*iter_lexicon_keys(words)))
    distinct_keys, inverse = np.unique(keys, return_inverse=True)
    key_idx, text_idx = np.divmod(
        sorted_distinct(inverse * len(batch) + words.text_of(positions)), len(batch)
    )
    is_toxic = batch["toxic"].to_numpy()[text_idx]
    return (
        distinct_keys.view(np.int64),
        np.bincount(key_idx, is_toxic),
        np.bincount(key_idx, 1 - is_toxic),
    )


def _log_odds(
    n_toxic: Column | np.ndarray, n_clean: Column | np.ndarray, base_rate: float
) -> Column | np.ndarray:
    """Return the log odds of an insult versus an ordinary word, whose documents are toxic at `base_rate`."""
    return (
        math.log(_PRIOR_ODDS)
        + n_toxic * math.log(_TOXIC_SHARE / base_rate)
        + n_clean * math.log(1 - _TOXIC_SHARE)
    )


def _find_matches(batch: pa.RecordBatch, matcher: Matcher) -> Columns:
    attacks = [[] for _ in range(len(batch))]
    for clause in matcher.clauses(batch["text"]):
        attacks[clause.text] += clause.attacks
    return batch["toxic"], attacks


def _independence_factors(attacks: pa.Table, n_entries: int) -> np.ndarray:
    """Estimate how independent each entry's matches are. Matches in duplicated text share the same context."""
    counts = attacks.group_by("entry").aggregate(
        [("context", "count_distinct"), ("context", "count")]
    )
    distinct_ratios = np.zeros(n_entries)
    distinct_ratios[counts["entry"].to_numpy()] = np.divide(
        counts["context_count_distinct"], counts["context_count"]
    )
    return distinct_ratios**2


def _estimate_weights(
    prior: np.ndarray, labels: np.ndarray, doc_idx: np.ndarray, attacks: pa.Table
) -> np.ndarray:
    """Estimate weights by expectation-maximisation, attributing each toxic document to its entries by their evidence.

    An extra bias entry, present once in every document, accounts for toxicity that no word explains.
    """
    doc_idx = np.append(doc_idx, np.arange(len(labels)))
    entry_idx = np.append(attacks["entry"], np.full(len(labels), len(prior)))
    exposure = np.append(attacks["weight"], np.ones(len(labels)))
    prior = np.append(prior, 0.0)
    total_exposure = np.bincount(entry_idx, exposure, len(prior)) + _PRIOR_STRENGTH
    doc_idx, entry_idx, exposure = (
        column[labels[doc_idx] == 1] for column in (doc_idx, entry_idx, exposure)
    )

    weights = np.maximum(prior, 0.1)
    max_delta = np.inf
    while max_delta > _CONVERGENCE_TOLERANCE:
        evidence = weights[entry_idx] * exposure
        expected_counts = evidence / -np.expm1(-np.bincount(doc_idx, evidence))[doc_idx]
        updated = (
            np.bincount(entry_idx, expected_counts, len(prior))
            + _PRIOR_STRENGTH * prior
        ) / total_exposure
        weights, max_delta = updated, np.abs(updated - weights).max()
    return weights[:-1]


def _fit_weights(
    lexicon: Lexicon, candidates: pa.Table, base_rate: float, matches: pa.Table
) -> Lexicon:
    """Fit the lexicon's weights and prune negligible insults. The candidates must be its first entries."""
    attacks = pa.table(
        pc.list_flatten(matches["attacks"]).flatten(), ["entry", "weight", "context"]
    )
    n_toxic = (
        candidates["toxic"].to_numpy()
        * _independence_factors(attacks, len(lexicon.keys))[: len(candidates)]
    )
    is_confident = _log_odds(
        n_toxic, candidates["clean"].to_numpy(), base_rate
    ) >= math.log(_CONFIDENT_ODDS)
    prior = np.append(INSULT_WEIGHT * is_confident, lexicon.weights[len(candidates) :])
    doc_idx = np.repeat(
        np.arange(len(matches)), pc.list_value_length(matches["attacks"])
    )
    weights = _estimate_weights(prior, matches["toxic"].to_numpy(), doc_idx, attacks)
    keep_mask = (weights > _NEGLIGIBLE_WEIGHT) | (lexicon.tags != Tag.INSULT)
    return Lexicon(lexicon.keys[keep_mask], lexicon.tags[keep_mask], weights[keep_mask])


def _with_candidates(seed_lexicon: Lexicon, candidates: pa.Table) -> Lexicon:
    keys = candidates["key"].to_numpy().view(np.uint64)
    candidate_lexicon = Lexicon(
        keys, np.full(len(keys), Tag.INSULT), np.zeros(len(keys))
    )
    return Lexicon(*map(np.concatenate, zip(candidate_lexicon, seed_lexicon)))


def train_lexicon(
    docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS
) -> Lexicon:
    """Fit the lexicon on the full text of at most `max_docs` documents, labelled 1 or 0 by `labels.toxic`.

    Labels with a null id, a null value or no matching document are skipped. An id with multiple labels is toxic if
    any of them is. Documents are deduplicated by id, then by text and label. If there are no labels, the seed lexicon
    is returned.
    """
    seed_lexicon = build_seed_lexicon()
    with Workspace(docs.sparkSession, "toxicity") as workspace:
        sample = workspace.save(_draw_sample(docs, labels, max_docs), "sample")
        counts = map_batches(
            sample, _count_keys, "key long, toxic double, clean double"
        )
        totals = workspace.save(
            counts.groupBy("key").sum("toxic", "clean").toDF(*counts.columns), "counts"
        )
        (base_rate,) = totals.agg(
            (total("toxic") + 1) / (total("toxic") + total("clean") + 2)
        ).first()

        log_odds = _log_odds(col("toxic"), col("clean"), base_rate)
        is_new = ~col("key").isin(seed_lexicon.keys.view(np.int64).tolist())
        # Sort by ascending precision, so that an insult takes precedence over a stem it shares with harmless words.
        precision = col("toxic") / (col("toxic") + col("clean") + 2)
        candidates = (
            totals.filter(is_new & (log_odds >= math.log(_MIN_ODDS)))
            .orderBy(precision, "key")
            .toArrow()
        )
        lexicon = _with_candidates(seed_lexicon, candidates)
        matches = map_batches(
            sample, partial(_find_matches, matcher=Matcher(lexicon)), _MATCHES_SCHEMA
        ).toArrow()
    return _fit_weights(lexicon, candidates, base_rate, matches)
