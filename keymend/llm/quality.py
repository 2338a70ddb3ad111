"""Document quality classification using co-training (Blum and Mitchell, 1998).

One classifier uses a document's text and another its metadata and layout. In each round, Spark scores all
unlabelled documents with both, and each classifier's most confident predictions become pseudo-labels for the
other. Both are then calibrated on out-of-fold predictions for the labelled rows and combined by a stacked model.

Only training examples are collected to the driver: at most
``max_training_rows + 2 * n_exchanges * labels_per_exchange`` rows.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, first, lit, struct

from keymend.llm.corpus import sample_labels
from keymend.llm.logistic import LinearModel, fit_logistic, sigmoid
from keymend.llm.quality_views import VIEWS, build_document_views, view_matrix
from keymend.llm.tasks import Columns, map_partitions
from keymend.operators.stacking import union_all
from keymend.sources.scratch import materialize, scratch_scope

_RIDGE = 10.0
_CALIBRATION_RIDGE = 0.1
_N_FOLDS = 4


class Examples(NamedTuple):
    """The training features and labels for one view's classifier."""

    features: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, view: str) -> "Examples":
        return cls(view_matrix(rows, view), rows["label"].to_numpy())

    def __add__(self, other: "Examples") -> "Examples":
        return Examples(
            np.vstack((self.features, other.features)),
            np.append(self.labels, other.labels),
        )

    def fit(self, rows: np.ndarray | slice = slice(None)) -> LinearModel:
        return fit_logistic(self.features[rows], self.labels[rows], _RIDGE)


@dataclass(frozen=True)
class QualityModel:
    """The calibrated per-view classifiers, the model that combines them, and the pseudo-label count per view."""

    classifiers: Mapping[str, LinearModel]
    combination: LinearModel
    n_pseudo_labels: Mapping[str, int]

    def score(self, views: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score``, ``keep`` (score >= 0.5) and per-view scores for `build_document_views` rows."""

        def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                logits = [
                    self.classifiers[view].logits(view_matrix(batch, view))
                    for view in VIEWS
                ]
                score = self.combination.probabilities(np.column_stack(logits))
                view_scores = {
                    f"{view}_score": sigmoid(view_logits)
                    for view, view_logits in zip(VIEWS, logits)
                }
                yield {
                    "doc_id": batch["doc_id"],
                    "score": score,
                    "keep": score >= 0.5,
                    **view_scores,
                }

        schema = "doc_id long, score double, keep boolean, content_score double, metadata_score double"
        return map_partitions(views, score_batches, schema)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata_columns: Sequence[str] = ("source", "lang"),
    **settings: float,
) -> DataFrame:
    """Run `co_train` on the documents with the given ``settings`` and return `QualityModel.score` for every row.

    Null text is treated as empty. Duplicate rows and rows with a null id are all scored. Without labels every score
    is 0.5, so all rows are kept. Empty input returns no rows.
    """
    views = materialize(build_document_views(docs, metadata_columns))
    return co_train(views, labels, **settings).score(views)


def co_train(
    views: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    n_exchanges: int = 3,
    labels_per_exchange: int = 500,
    min_confidence: float = 0.9,
) -> QualityModel:
    """Fit a quality model on the labelled and unlabelled rows of `build_document_views`.

    ``labels`` has the columns ``doc_id`` and ``quality`` (0 or 1). Documents with identical views are deduplicated.
    See `corpus.sample_labels` for how irregular labels are handled.

    Args:
        max_training_rows: the maximum size of the labelled sample.
        labels_per_exchange: the maximum pseudo-labels per view and round, split by the labelled class distribution.
        min_confidence: the minimum predicted probability for a pseudo-label.
    """
    sample = broadcast(sample_labels(labels, "quality", max_training_rows))
    max_row = F.max(struct("key", "label", *VIEWS)).alias("row")
    deduplicated = views.join(sample, "doc_id").groupBy("doc_id").agg(max_row)
    labelled = _collect_distinct_examples(deduplicated.select("row.*"), "key")
    examples = {view: Examples.of(labelled, view) for view in VIEWS}
    positive_rate = (labelled["label"].to_numpy().sum() + 1) / (len(labelled) + 2)
    quotas = [
        int(labels_per_exchange * (1 - positive_rate)),
        ceil(labels_per_exchange * positive_rate),
    ]

    used_keys = labelled["key"].to_numpy()
    for _ in range(n_exchanges):
        teachers = {view: examples[view].fit() for view in VIEWS}
        pseudo_labelled = _select_pseudo_labels(
            views, teachers, used_keys, quotas, min_confidence
        )
        if not len(pseudo_labelled):
            break
        for student in VIEWS:
            examples[student] += Examples.of(
                pseudo_labelled.filter(pc.field("teacher") != student), student
            )
        used_keys = np.union1d(used_keys, pseudo_labelled["key"].to_numpy())
    return _calibrate_and_combine(examples, labelled["label"].to_numpy())


def _collect_distinct_examples(df: DataFrame, *keys: str) -> pa.Table:
    view_aggs = (first(view).alias(view) for view in VIEWS)
    collected = (
        df.groupBy(*keys).agg(F.max("label").alias("label"), *view_aggs).toArrow()
    )
    return collected.sort_by([(key, "ascending") for key in keys])


def _select_pseudo_labels(
    views: DataFrame,
    teachers: Mapping[str, LinearModel],
    used_keys: np.ndarray,
    quotas: list[int],
    min_confidence: float,
) -> pa.Table:
    """Select the highest-confidence documents for each ``teacher`` and ``label``, excluding ``used_keys``."""

    def predict_logits(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            unlabelled = batch.filter(~np.isin(batch["key"].to_numpy(), used_keys))
            yield {
                "key": unlabelled["key"],
                **{
                    view: teachers[view].logits(view_matrix(unlabelled, view))
                    for view in VIEWS
                },
            }

    def select_most_confident(teacher: str, label: int) -> DataFrame:
        logit = col(teacher) if label else -col(teacher)
        confident = logits.filter(
            logit >= np.log(min_confidence / (1 - min_confidence))
        )
        selected = confident.orderBy(logit.desc(), "key").limit(quotas[label])
        return selected.select(
            "key", lit(teacher).alias("teacher"), lit(label).alias("label")
        )

    with scratch_scope():
        logits = map_partitions(
            views, predict_logits, "key long, content double, metadata double"
        )
        logits = materialize(logits.dropDuplicates(["key"]))
        selected = union_all(
            select_most_confident(teacher, label)
            for teacher in VIEWS
            for label in (0, 1)
        )
        return _collect_distinct_examples(
            views.join(broadcast(selected), "key"), "key", "teacher"
        )


def _calibrate_and_combine(
    examples: Mapping[str, Examples], labels: np.ndarray
) -> QualityModel:
    """Calibrate each view's classifier by Platt scaling on out-of-fold logits, then fit the stacked model.

    Each view's examples must start with the rows that have the ground-truth ``labels``.
    """
    classifiers, calibrated = {}, []
    for view in VIEWS:
        train_set = examples[view]
        folds = np.append(
            np.arange(len(labels)) % _N_FOLDS,
            np.full(len(train_set.labels) - len(labels), -1),
        )
        oof_logits = np.zeros((len(labels), 1))
        for fold in range(_N_FOLDS):
            oof_logits[fold::_N_FOLDS, 0] = train_set.fit(folds != fold).logits(
                train_set.features[folds == fold]
            )
        raw = train_set.fit()
        scaling = fit_logistic(oof_logits, labels, _CALIBRATION_RIDGE)
        classifiers[view] = LinearModel(
            raw.weights * scaling.weights[0],
            raw.bias * scaling.weights[0] + scaling.bias,
        )
        calibrated.append(scaling.logits(oof_logits))
    combination = fit_logistic(np.column_stack(calibrated), labels, _CALIBRATION_RIDGE)
    return QualityModel(
        classifiers,
        combination,
        {view: len(examples[view].labels) - len(labels) for view in VIEWS},
    )
