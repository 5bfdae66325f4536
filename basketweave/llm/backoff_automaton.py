"""Document scoring with a smoothed n-gram model, implemented as a weighted automaton with failure arcs.

Each state is a context seen in training, and each arc is a token seen after that context. A token with no matching
arc follows the failure arc, which drops the oldest context token and applies the backoff weight:

    P(w | h) = (c(h w) + r(h) P(w | shorter h)) / (c(h) + r(h))        P(w) = (c(w) + 1) / (N + V + 1)

This is Witten-Bell interpolation with r(h) = novelty * c(h) ** 0.75, a Heaps' law estimate of the number of
distinct continuations. N-grams are not pruned, so the model grows with the corpus and is never loaded onto a
single machine. Each slab (batch of documents) fetches counts for its own n-grams and builds only the reachable
part of the automaton.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave.llm.slabs import SlabResponse, Entries, Slabs
from basketweave.llm.words import Words, enumerate_groups, fingerprint_runs

_RESULT_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"

_HEAPS_EXPONENT = 0.75

# Hash of the end-of-text token, which also serves as the context for a document's first word.
_END_TOKEN_HASH = np.uint64(0x5851F42D4C957F2D)

# The state for the empty context.
_ROOT_STATE = 0

# Number of tokens per lane in the vectorized traversal.
_LANE_TOKENS = 256


def score_documents(
    docs: DataFrame, training: Column, order: int = 3, novelty: float = 4.0
) -> DataFrame:
    """Train an ``order``-gram model on the rows matching the ``training`` predicate, then score every row.

    Tokens are ASCII-lowercased words plus one end token per document. To score against a separate corpus, union
    it with ``docs`` and select its rows with ``training``. Returns one row per input row: ``doc_id``, ``trained``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (N), and the text's log10 probability
    under the add-one unigram model (``base_score``) and the full model (``score``).

    Null text is treated as empty and has only the end token. A null predicate is treated as false. Duplicate rows
    are each used for training and scored. With no training rows, all scores are 0. Other columns are ignored.
    """
    if order < 1 or novelty <= 0:
        raise ValueError("order and novelty must be positive")
    is_training = F.coalesce(training, F.lit(False)).alias("trained")
    slabs = Slabs(docs.select(F.col("doc_id").cast("long"), "text", is_training))
    ngram_counts = [
        slabs.tally(partial(_extract_ngrams, length)) for length in range(1, order + 1)
    ]
    unigram_stats = ngram_counts[0].measures
    smoothing = _Smoothing(
        unigram_stats["total"] or 0, unigram_stats["distinct"] or 0, novelty
    )
    return slabs.judge(ngram_counts, partial(_score_slab, smoothing), _RESULT_SCHEMA)


@dataclass(frozen=True)
class _Smoothing:
    tokens: int
    vocabulary: int
    novelty: float

    def unigram(self, counts: np.ndarray | int) -> np.ndarray | float:
        return (counts + 1) / (self.tokens + self.vocabulary + 1)

    def backoff(self, context_counts: np.ndarray) -> np.ndarray:
        """Return the probability mass that each context reserves for the lower-order model."""
        return self.novelty / (context_counts ** (1 - _HEAPS_EXPONENT) + self.novelty)


class _TokenStream:
    """A slab's documents as one token sequence. Each end token is also the next document's initial context."""

    def __init__(self, docs: pa.RecordBatch):
        words = Words.split(docs["text"], lower=True)
        self.sizes = words.counts + 1
        self.text, self._nth = enumerate_groups(self.sizes)
        self._hashes = np.insert(words.hashes(), words.bounds, _END_TOKEN_HASH)
        self._trained = docs["trained"].to_numpy(zero_copy_only=False)

    def places(self, length: int) -> np.ndarray:
        """Return the token positions at which an n-gram of this length ends."""
        return np.flatnonzero(self._nth + 2 >= length)

    def ngrams(self, length: int) -> Entries:
        """Return the distinct n-grams of this length, with their counts in the slab's training documents."""
        positions = self.places(length)
        fingerprints = fingerprint_runs(
            self._hashes, positions + 2 - length, positions + 2
        )
        return Entries.of(fingerprints, self._trained[self.text[positions]])


@dataclass(frozen=True)
class _Automaton:
    """A weighted backoff automaton with slab-local token and state ids. All weights are log10 probabilities."""

    alphabet: int
    arcs: pd.Index  # state * alphabet + token
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: (
        np.ndarray
    )  # indexed by state; the root entry is the out-of-vocabulary weight
    failure_targets: np.ndarray

    def step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state by one token, updating ``states`` in place, and return the accumulated weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arc_ids = self.arcs.get_indexer(
                states[pending] * self.alphabet + tokens[pending]
            )
            matched = pending[arc_ids >= 0]
            unmatched = pending[arc_ids < 0]
            arc_ids = arc_ids[arc_ids >= 0]
            weights[matched] += self.arc_weights[arc_ids]
            states[matched] = self.arc_targets[arc_ids]
            weights[unmatched] += self.failure_weights[states[unmatched]]
            pending = unmatched[states[unmatched] != _ROOT_STATE]
            states[pending] = self.failure_targets[states[pending]]
        return weights

    def traverse(self, tokens: np.ndarray, memory: int) -> np.ndarray:
        """Return the weight of each token in a left-to-right traversal.

        The sequence is split into lanes that advance in lockstep. A state depends only on the last ``memory``
        tokens, so warming up a lane on those tokens gives the same state as processing the entire prefix.
        """
        num_lanes = -(-len(tokens) // _LANE_TOKENS)
        padded = np.pad(
            tokens,
            (memory, num_lanes * _LANE_TOKENS - len(tokens)),
            constant_values=tokens[-1],
        )
        states = np.full(num_lanes, _ROOT_STATE)
        weights = [
            self.step(states, padded[i::_LANE_TOKENS][:num_lanes])
            for i in range(memory + _LANE_TOKENS)
        ]
        return np.stack(weights[memory:], axis=1).ravel()[: len(tokens)]


def _build_automaton(
    stream: _TokenStream,
    levels: list[tuple[Entries, np.ndarray]],
    smoothing: _Smoothing,
) -> _Automaton:
    """Build states and arcs from a slab's n-grams of each order and their corpus counts.

    Each n-gram seen in training gets a state id, an arc from its context, and a failure arc to its suffix.
    """
    tokens = levels[0][0].codes
    alphabet_size = len(levels[0][1])
    counts = np.array([smoothing.tokens])
    probs = np.array([smoothing.unigram(0)])
    arcs = []
    arc_targets = []
    failure_targets = [np.array([_ROOT_STATE])]
    state_by_position = np.full(len(tokens), _ROOT_STATE)
    for length, (ngrams, totals) in enumerate(levels, start=1):
        positions = stream.places(length)
        seen = np.flatnonzero(totals)
        end_positions = positions[ngrams.firsts[seen]]
        # The first token's context is an end token. Index -1 wraps to the last token, which is also an end token.
        context_ids = state_by_position[end_positions - 1]
        suffix_ids = state_by_position[end_positions]
        new_ids = len(counts) + np.arange(len(seen))
        state_by_ngram = np.full(len(totals), _ROOT_STATE)
        state_by_ngram[seen] = new_ids
        state_by_position[positions] = state_by_ngram[ngrams.codes]
        if length == 1:
            ngram_probs = smoothing.unigram(totals[seen])
            start_state = state_by_position[-1]
        else:
            backoff = smoothing.backoff(counts[context_ids])
            ngram_probs = (1 - backoff) * totals[seen] / counts[
                context_ids
            ] + backoff * probs[suffix_ids]
        arcs.append(context_ids * alphabet_size + tokens[end_positions])
        target_ids = new_ids if length < len(levels) else suffix_ids
        arc_targets.append(
            np.where(
                (tokens[end_positions] == tokens[-1]) & (length > 1),
                start_state,
                target_ids,
            )
        )
        failure_targets.append(suffix_ids)
        counts = np.append(counts, totals[seen])
        probs = np.append(probs, ngram_probs)
    return _Automaton(
        alphabet_size,
        arcs=pd.Index(np.concatenate(arcs)),
        arc_weights=np.log10(probs[1:]),
        arc_targets=np.concatenate(arc_targets),
        failure_weights=np.log10(
            np.append(probs[_ROOT_STATE], smoothing.backoff(counts[1:]))
        ),
        failure_targets=np.concatenate(failure_targets),
    )


def _extract_ngrams(length: int, docs: pa.RecordBatch) -> Entries:
    return _TokenStream(docs).ngrams(length)


def _score_slab(
    smoothing: _Smoothing, docs: pa.RecordBatch, *answers: SlabResponse
) -> tuple:
    stream = _TokenStream(docs)
    ngrams = [stream.ngrams(length) for length in range(1, len(answers) + 1)]
    levels = [
        (entries, response.totals(entries))
        for entries, response in zip(ngrams, answers, strict=True)
    ]
    tokens = ngrams[0].codes
    unigram_counts = levels[0][1][tokens]
    weights = _build_automaton(stream, levels, smoothing).traverse(
        tokens, memory=len(levels) - 1
    )
    return (
        docs["doc_id"],
        docs["trained"],
        stream.sizes,
        np.bincount(stream.text[unigram_counts > 0], minlength=len(docs)),
        np.full(len(docs), smoothing.tokens),
        np.bincount(stream.text, np.log10(smoothing.unigram(unigram_counts))),
        np.bincount(stream.text, weights),
    )
