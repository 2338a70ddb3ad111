"""Score document toxicity by the likelihood ratio between a toxic and a non-toxic language model."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, first, lit, tanh

from keymend.llm.corpus import (
    select_id_and_text,
    sample_labels,
    deduplicate_by_id,
    text_key,
    text_or_empty,
)
from keymend.llm.kneser_ney import Bigrams, ClassModels, fit_class_models
from keymend.llm.logistic import LinearModel, fit_logistic
from keymend.llm.tasks import block_slices, ship_library
from keymend.sources.scratch import materialize, scratch_scope

# Pseudo-count added to each text's length during normalization, so a single unusual word can't dominate the score.
NEUTRAL_WORDS = 10


@dataclass(frozen=True)
class ToxicityModel:
    """The broadcast `ClassModels` and the calibration model that maps their score to a probability."""

    class_models: Broadcast
    calibration: LinearModel

    def score(self, text_column: str = "text") -> Column:
        """Return the probability that the whole text is toxic. Nulls and texts with no words score 0."""
        logit = (
            _likelihood_ratio_score(self.class_models, text_column)
            * float(self.calibration.weights[0])
            + self.calibration.bias
        )
        return coalesce(0.5 * (1 + tanh(logit / 2)), lit(0.0))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    max_entries: int = 300_000,
) -> ToxicityModel:
    """Fit a model on the documents labeled 0 or 1 in ``labels`` (``doc_id``, ``toxic``); see `corpus.sample_labels`.

    Identical texts are deduplicated. If there are no toxic examples, as with empty inputs, nothing scores as toxic.

    Args:
        max_training_rows: the maximum size of the labeled sample.
        max_entries: the maximum number of words, and of bigrams, in the broadcast model.
    """
    with scratch_scope():
        sample = broadcast(sample_labels(labels, "toxic", max_training_rows))
        train_df = materialize(
            deduplicate_by_id(select_id_and_text(docs).join(sample, "doc_id", "semi"))
            .join(sample, "doc_id")
            .groupBy(text_key())
            .agg(first("text").alias("text"), F.max("label").alias("label"))
            .select("text", "label")
        )
        class_models = docs.sparkSession.sparkContext.broadcast(
            fit_class_models(train_df, max_entries)
        )
        ship_library(docs.sparkSession)
        scored = (
            train_df.select(
                _likelihood_ratio_score(class_models, "text").alias("evidence"), "label"
            )
            .toArrow()
            .drop_null()
        )
    raw_scores = scored["evidence"].to_numpy()
    is_toxic = scored["label"].to_numpy()
    if not is_toxic.any():
        return ToxicityModel(class_models, LinearModel(np.zeros(1), -np.inf))
    return ToxicityModel(
        class_models, fit_logistic(raw_scores[:, None], is_toxic, ridge=0.01)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if score >= 0.5) per row, including duplicate and null ids."""
    scored = docs.select(col("doc_id").cast("long"), model.score().alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop the rows that `score_toxicity` predicts to be toxic. Keeps all columns and requires no shuffle."""
    return docs.filter(model.score() < 0.5)


def _likelihood_ratio_score(class_models: Broadcast, text_column: str) -> Column:
    """Return the signed square root of the toxic/non-toxic log-likelihood ratio per bigram, or null if no words.

    The models are calibrated on their own training texts, so unseen toxic texts score lower. The square root puts
    the decision threshold about a quarter of the way to the toxic examples instead of halfway.
    """

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _score_block(class_models.value, texts[block])
                for block in block_slices(texts)
            ]
        )

    return score_texts(text_or_empty(text_column))


def _score_block(models: ClassModels, texts: pa.Array) -> pa.Array:
    bigrams = Bigrams.of(texts)
    nontoxic_log_probs, toxic_log_probs = np.log(
        models.probabilities(bigrams.previous, bigrams.word)
    ).T
    lengths = np.bincount(bigrams.text, minlength=len(texts))
    log_ratios = np.bincount(
        bigrams.text, toxic_log_probs - nontoxic_log_probs, len(texts)
    ) / (lengths + NEUTRAL_WORDS)
    return pa.array(
        np.sign(log_ratios) * np.sqrt(np.abs(log_ratios)), mask=lengths == 0
    )
