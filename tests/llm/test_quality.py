import numpy as np
import pytest

from keymend.llm.corpus import is_held_out
from keymend.llm.logistic import fit_logistic, sigmoid
from keymend.llm.quality import co_train, score_quality
from keymend.llm.quality_views import build_document_views
from keymend.llm.queries import quality_scores, training_labels
from keymend.sources.scratch import materialize
from tests.llm.support import VERY_LONG_TEXT, create_documents_df
from tests.support import row_multiset

LABEL_SCHEMA = "doc_id long, quality int"


def collect_holdout_scores(scored_df, data_dir):
    labels_df = scored_df.sparkSession.read.parquet(
        str(data_dir / "labels.parquet")
    ).where(is_held_out())
    return scored_df.join(labels_df, "doc_id").toPandas()


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(5)
    features = rng.normal(3, [1, 10, 0], (20_000, 3))
    labels = rng.random(20_000) < sigmoid(features @ [1, -0.2, 0] - 2)
    model = fit_logistic(features, labels, ridge=0.1)
    assert [*model.weights, model.bias] == pytest.approx([1, -0.2, 0, -2], abs=0.15)


def test_held_out_documents_are_classified_with_calibrated_scores(spark, data_root):
    holdout_pdf = collect_holdout_scores(
        quality_scores(spark, str(data_root / "sf0.01")), data_root / "sf0.01"
    )
    assert (holdout_pdf.keep == holdout_pdf.quality).mean() > 0.97 and (
        (holdout_pdf.score - holdout_pdf.quality) ** 2
    ).mean() < 0.03


def test_co_training_learns_from_few_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    views_df = materialize(
        build_document_views(
            spark.read.parquet(str(data_dir / "documents.parquet")), ["source", "lang"]
        )
    )

    model = co_train(
        views_df,
        training_labels(spark, str(data_dir)),
        max_training_rows=80,
        labels_per_exchange=40,
    )

    # Three co-training rounds add up to 120 pseudo-labels per view; low-confidence predictions are skipped.
    assert all(
        100 < model.n_pseudo_labels[view] <= 120 for view in ("content", "metadata")
    )
    holdout_pdf = collect_holdout_scores(model.score(views_df), data_dir)
    assert (holdout_pdf.keep == holdout_pdf.quality).mean() > 0.93


def test_edge_case_rows(spark, table):
    high_quality_rows = [
        (n, f"Sentence number {n} is fine. So is the next one.") for n in range(10, 30)
    ]
    low_quality_rows = [(n, "$$$ ### " * n) for n in range(30, 50)]
    edge_case_rows = [
        (1, None),
        (2, ""),
        (3, VERY_LONG_TEXT),
        high_quality_rows[0],
        (None, high_quality_rows[1][1]),
        (None, low_quality_rows[1][1]),
    ]
    labels_df = table(
        LABEL_SCHEMA,
        *((n, int(n < 30)) for n in range(10, 50)),
        (10, 0),
        (1, None),
        (None, 1),
        (99, 0),
    )
    docs_df = create_documents_df(
        spark, high_quality_rows + low_quality_rows + edge_case_rows
    ).selectExpr("*", "IF(doc_id % 3 = 0, 'web', NULL) AS source")

    scored_df = score_quality(docs_df, labels_df, ["source"], n_exchanges=1).where(
        "score BETWEEN 0 AND 1"
    )

    assert (
        scored_df.count() == 46
        and len(row_multiset(scored_df.where("doc_id < 3").select("score"))) == 1
    )
    expected = [
        *((n, n < 30) for n in [10, *range(10, 50)]),
        (None, True),
        (None, False),
    ]
    assert row_multiset(
        scored_df.where("doc_id IS NULL OR doc_id > 3").select("doc_id", "keep")
    ) == row_multiset(expected)


def test_empty_tables(spark, table):
    assert score_quality(
        create_documents_df(spark, []), table(LABEL_SCHEMA, (1, 1)), []
    ).isEmpty()
    assert row_multiset(
        score_quality(create_documents_df(spark, [(1, "a")]), table(LABEL_SCHEMA), [])
    ) == {(1, 0.5, True, 0.5, 0.5): 1}
