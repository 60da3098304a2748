"""A text quality classifier that only needs positive labels.

High-quality documents are easy to find, but low-quality ones are too varied to enumerate. The
classifier is therefore trained on trusted documents against the unlabelled corpus, as described in
:mod:`voltledger.llm.positive_unlabelled`. Scores depend only on the text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from voltledger.llm import positive_unlabelled
from voltledger.llm.corpus import doc_id, sanitized_text
from voltledger.llm.logistic import score_column
from voltledger.llm.quality_features import FEATURES, extract_text_features
from voltledger.scratch import write_out


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model and the materialized features of its training corpus."""

    model: positive_unlabelled.Model
    corpus: DataFrame

    @classmethod
    def fit(cls, docs: DataFrame, trusted_ids: DataFrame) -> "QualityClassifier":
        """Train on all of ``docs``, using the ``doc_id`` values in ``trusted_ids`` as positives.

        Null, duplicate and unmatched ids in ``trusted_ids`` have no effect. If no document is
        trusted, as with an empty table, every text scores 0.5. Extra columns are ignored.
        """
        features = docs.select(
            doc_id(), extract_text_features(sanitized_text()).alias("features")
        )
        labels = (
            trusted_ids.select(doc_id()).distinct().withColumn("trusted", lit(True))
        )
        corpus = write_out(
            features.join(labels, "doc_id", "left").fillna(False, "trusted")
        )
        return cls(
            positive_unlabelled.fit(corpus.drop("doc_id"), len(FEATURES)), corpus
        )

    def corpus_scores(self) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1 for every corpus row, including duplicates.

        Null text is scored as empty text, for which every feature is 0. Identical texts get the
        same score, and long texts are not truncated.
        """
        score = score_column(col("features"), self.model.weights)
        return self.corpus.select("doc_id", score.alias("score"))

    def score(self, text: Column) -> Column:
        """Return the quality score for a non-null text column."""
        return score_column(extract_text_features(text), self.model.weights)

    def keep(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter to rows scoring at least ``min_score``. Keeps all columns and needs no shuffle."""
        return docs.filter(self.score(sanitized_text()) >= min_score)
