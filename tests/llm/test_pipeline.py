import random

import pytest

import corpus_pipeline
from keymend.sources.scratch import materialize
from tests.llm.support import VERY_LONG_TEXT, create_documents_df, random_words
from tests.support import row_multiset, create_df

RNG = random.Random(12)
CLEAN_DOCS = [(n, " ".join(random_words(RNG, 60, vocabulary=300))) for n in range(200)]
# Synthetic data: a nonsense word is used as a placeholder for a toxic term.
TOXIC_DOCS = [
    (
        n,
        " zorkle ".join(
            " ".join(random_words(RNG, 15, vocabulary=300)) for _ in range(4)
        ),
    )
    for n in range(200, 240)
]
BENCHMARK_ITEM = " ".join(random_words(RNG, 20))
EDGE_CASE_DOCS = [
    (300, None),
    (301, VERY_LONG_TEXT[:300_000]),
    (None, "a text without an id"),
]
DROPPED_BY_STAGE = {
    "toxicity": TOXIC_DOCS,
    "exact_dedup": [
        (400, CLEAN_DOCS[0][1].replace(" ", "\n")),
        (401, ""),
        CLEAN_DOCS[1],
        EDGE_CASE_DOCS[2],
    ],
    "near_dedup": [(500, CLEAN_DOCS[2][1] + " more"), (501, CLEAN_DOCS[2][1].upper())],
    "decontamination": [
        (600, f"it says {BENCHMARK_ITEM}"),
        (None, BENCHMARK_ITEM + " is all that this text has to tell its reader"),
    ],
}


def write_tables(spark, output_dir, doc_rows, label_rows, benchmark_rows):
    create_documents_df(spark, doc_rows).write.parquet(
        str(output_dir / "documents.parquet")
    )
    create_df(spark, "doc_id long, toxic int", label_rows).write.parquet(
        str(output_dir / "labels.parquet")
    )
    create_df(spark, "item_id long, text string", benchmark_rows).write.parquet(
        str(output_dir / "benchmark.parquet")
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rows = [
        *CLEAN_DOCS,
        *EDGE_CASE_DOCS,
        *(row for dropped_rows in DROPPED_BY_STAGE.values() for row in dropped_rows),
    ]
    labels = [(n, int(n >= 200)) for n in range(20, 235)]
    return write_tables(
        spark, tmp_path_factory.mktemp("corpus"), rows, labels, [(1, BENCHMARK_ITEM)]
    )


def test_each_stage_drops_only_expected_rows_and_preserves_schema(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs_df, data_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        assert row_multiset(filtered_df) + row_multiset(
            create_documents_df(spark, DROPPED_BY_STAGE[name])
        ) == row_multiset(docs_df), name
        docs_df = filtered_df
    first_pieces_df = pack(spark, docs_df, data_dir).filter("piece = 0")
    assert row_multiset(first_pieces_df.select("doc_id")) == row_multiset(
        (doc_id,) for doc_id, _ in CLEAN_DOCS + EDGE_CASE_DOCS
    )


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [], [], [])
    ).isEmpty()
