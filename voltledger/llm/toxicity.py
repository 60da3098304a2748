"""Lexicon-based toxicity scoring that matches misspellings and distinguishes quotation from abuse.

Fitting has three steps, each a pass over the labelled texts:

1. Build a lexicon of words and stems that are strongly overrepresented in toxic texts.
2. Estimate a weight for each term and spelling form. A misspelling inherits most of the term's
   weight, unless clean texts contain benign words at the same edit distance.
3. Fit a logistic model that maps a text's weighted hits to a probability.

Scoring is a single pass over the corpus with no shuffle, and depends only on the text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    lit,
    pmod,
    xxhash64,
)

from voltledger.limits import get_max_parallelism
from voltledger.llm.corpus import doc_id, select_id_and_text, sanitized_text
from voltledger.llm.fuzzy_lexicon import SUFFIX_WILDCARD, Lexicon
from voltledger.llm.logistic import Objective, minimise, score_column, sigmoid
from voltledger.llm.ragged import iter_text_chunks, iter_text_slices
from voltledger.llm.toxic_hits import N_FORMS, find_hits
from voltledger.llm.toxic_terms import learn_toxic_terms
from voltledger.scratch import Materializer, materialize_and_measure, working_tables

# Prior for each form as a fraction of the term's weight: exact, one edit, two edits, obfuscated.
_FORM_PRIOR_FACTORS = np.array([1.0, 0.8, 0.6, 1.0])
# Strength of the prior, as a pseudo-count of hits.
_PRIOR_HITS = 2
_PEAK_WINDOW_WORDS = 100
# Untrained intercept and coefficients for the total, peak and density hit features.
_DEFAULT_WEIGHTS = np.array([-3.0, 1.0, 2.0, 1.0])


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, a weight per term and form, and the weights of the logistic model."""

    lexicon: Lexicon
    term_weights: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        known_terms: Sequence[str] = (),
        max_labelled: int = 50_000,
        max_terms: int = 5_000,
    ) -> "ToxicityModel":
        """Fit the model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

        Uses a deterministic sample of at most ``max_labelled`` documents. The top ``max_terms``
        words and stems are added to ``known_terms``, in which a trailing ``*`` marks a stem.
        Null labels and ids are ignored, and conflicting labels resolve to 1. Without labels,
        only the known terms are used. Extra columns are ignored.
        """
        seed_terms = [term.lower() for term in known_terms]
        with working_tables(docs.sparkSession) as materialize:
            sample, stats = materialize_and_measure(
                _sample_labelled_texts(docs, labels, max_labelled, materialize),
                materialize,
                n=count("*"),
                n_toxic=count_if("toxic"),
            )
            toxic_rate = (stats["n_toxic"] + 1) / (stats["n"] + 2)
            learned_terms = learn_toxic_terms(
                sample, toxic_rate, stats["n"], max_terms, materialize
            )
            lexicon = Lexicon(list(dict.fromkeys([*seed_terms, *learned_terms])))
            term_weights = _estimate_term_weights(
                sample, lexicon, seed_terms, toxic_rate
            )
            features = _compute_hit_features(col("text"), lexicon, term_weights)
            examples = sample.select("toxic", features.alias("evidence")).toArrow()
        return cls(lexicon, term_weights, _fit_logistic_weights(examples))

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1 for every row, including duplicates.

        Null and empty texts score the same as any text with no hits. Identical texts get identical
        scores, and long texts are not truncated. Extra columns are ignored.
        """
        features = _compute_hit_features(
            sanitized_text(), self.lexicon, self.term_weights
        )
        return docs.select(
            doc_id(), score_column(features, self.weights).alias("score")
        )

    def hits(self, docs: DataFrame) -> DataFrame:
        """Return each matched ``word`` with its ``term``, ``form`` and ``context`` weight."""
        return _extract_hits(select_id_and_text(docs), self.lexicon)


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_labelled: int, materialize: Materializer
) -> DataFrame:
    """Sample distinct (text, label) pairs, so that a duplicated text counts as one example."""
    texts = select_id_and_text(docs)
    doc_labels = labels.groupBy(doc_id()).agg(
        F.max(col("toxic").cast("int") == 1).alias("toxic")
    )
    eligible, stats = materialize_and_measure(
        doc_labels.dropna().join(texts.select("doc_id"), "doc_id", "left_semi"),
        materialize,
        n=count("*"),
    )
    # Pre-filter by hash bucket so that the task applying the limit receives few excess rows.
    bucket = pmod(xxhash64("doc_id"), lit(stats["n"] + 1))
    sampled_labels = (
        eligible.filter(bucket < 2 * max_labelled)
        .orderBy(bucket, "doc_id")
        .limit(max_labelled)
    )
    labelled = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .select("text", "toxic")
        .distinct()
    )
    return labelled.repartition(get_max_parallelism(docs.sparkSession), "text")


def _extract_hits(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return one row per hit, passing through all input columns except ``text``."""

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            hits = find_hits(chunk["text"], lexicon)
            codes = hits.words.codes
            passthrough = chunk.drop_columns("text").take(hits.rows)
            yield pa.record_batch(
                {
                    **dict(zip(passthrough.schema.names, passthrough)),
                    "position": hits.places - codes.offsets[hits.rows],
                    "word": hits.words.vocabulary.take(codes.values[hits.places]),
                    "term": pa.array(lexicon.terms, pa.string()).take(hits.terms),
                    "form": hits.forms,
                    "context": hits.context,
                }
            )

    hit_schema = "position long, word string, term string, form long, context double"
    return texts.mapInArrow(
        match_batches, f"{texts.drop('text').schema.toDDL()}, {hit_schema}"
    )


def _estimate_term_weights(
    sample: DataFrame, lexicon: Lexicon, known_terms: Sequence[str], toxic_rate: float
) -> np.ndarray:
    """Estimate, per term and form, the fraction of hits in toxic texts in excess of chance."""
    hit_totals = (
        _extract_hits(sample, lexicon)
        .groupBy("term", "form", "toxic")
        .agg(F.sum("context"))
    )
    term_to_id = {term: term_id for term_id, term in enumerate(lexicon.terms)}
    clean_hits, toxic_hits = counts = np.zeros((2, len(term_to_id), N_FORMS))
    for term, form, is_toxic, total in hit_totals.collect():
        counts[int(is_toxic), term_to_id[term], form] = total
    excess = toxic_hits - clean_hits * toxic_rate / (1 - toxic_rate)

    def smooth_with_prior(prior: np.ndarray) -> np.ndarray:
        return np.maximum(excess + _PRIOR_HITS * prior, 0) / (
            toxic_hits + clean_hits + _PRIOR_HITS
        )

    is_known = np.isin(lexicon.terms, known_terms)[:, None]
    # A word whose exact hits match a stem inherits its weight, so misspellings still count.
    spellings = pa.array(
        [term.removesuffix(SUFFIX_WILDCARD) for term in lexicon.terms], pa.string()
    )
    is_stem = np.array([term.endswith(SUFFIX_WILDCARD) for term in lexicon.terms], bool)
    source_term_ids = np.where(
        is_stem, np.arange(len(term_to_id)), lexicon.nearest(spellings)[0]
    )
    exact_weights = smooth_with_prior(is_known)[source_term_ids, :1]
    return np.hstack(
        [exact_weights, smooth_with_prior(exact_weights * _FORM_PRIOR_FACTORS)[:, 1:]]
    )


def _compute_hit_features(
    text: Column, lexicon: Lexicon, term_weights: np.ndarray
) -> Column:
    """Compute the log-scaled total, sliding-window peak and density of a text's weighted hits."""

    def extract_features(texts: pa.Array) -> pa.Array:
        features = np.zeros((len(texts), len(_DEFAULT_WEIGHTS) - 1))
        for rows in iter_text_slices(texts):
            hits = find_hits(texts[rows], lexicon)
            # Round to integers so that sums are exact and independent of other rows in the chunk.
            hit_scores = np.rint(
                1000 * term_weights[hits.terms, hits.forms] * hits.context
            )
            window_ends = np.minimum(
                hits.places + _PEAK_WINDOW_WORDS,
                hits.words.codes.offsets[hits.rows + 1],
            )
            prefix_sums = np.concatenate([[0], np.cumsum(hit_scores)])
            total, peak, density = features[rows].T
            np.add.at(total, hits.rows, hit_scores)
            np.maximum.at(
                peak,
                hits.rows,
                prefix_sums[np.searchsorted(hits.places, window_ends)]
                - prefix_sums[:-1],
            )
            density += (
                total
                * _PEAK_WINDOW_WORDS
                / np.maximum(hits.words.codes.sizes, _PEAK_WINDOW_WORDS)
            )
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * features.shape[1]
        return pa.ListArray.from_arrays(offsets, np.log1p(features / 1000).ravel())

    return arrow_udf(extract_features, "array<double>")(text)


def _fit_logistic_weights(examples: pa.Table) -> np.ndarray:
    """Fit a delta from the default weights, so the defaults dominate when labels are scarce."""
    x = np.ones((len(examples), len(_DEFAULT_WEIGHTS)))
    x[:, 1:] = np.reshape(
        examples["evidence"].to_pylist(), (len(x), len(_DEFAULT_WEIGHTS) - 1)
    )
    labels = examples["toxic"].to_numpy()

    def log_loss(delta: np.ndarray) -> Objective:
        margins = x @ (_DEFAULT_WEIGHTS + delta)
        probs = sigmoid(margins)
        loss = (np.logaddexp(0, margins) - labels * margins).sum()
        return Objective(loss, (probs - labels) @ x, (x.T * (probs * (1 - probs))) @ x)

    initial_delta = np.zeros(len(_DEFAULT_WEIGHTS))
    return _DEFAULT_WEIGHTS + minimise(
        log_loss, initial_delta, np.full(len(initial_delta), 0.5), tolerance=1e-8
    )
