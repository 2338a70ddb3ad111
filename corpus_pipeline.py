"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)``, where ``docs`` is the previous stage's output and ``data_dir`` contains
the ``labels`` and ``benchmark`` tables. All stages except the last only filter rows and preserve every input column,
regardless of its name. Null text is treated as empty, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from keymend import build_session
from keymend.llm.corpus import text_key, exclude_documents
from keymend.llm.decontamination import find_benchmark_matches
from keymend.llm.digest_index import DigestIndex
from keymend.llm.jaccard_join import find_near_duplicate_groups
from keymend.llm.packing import tokenize_into_pieces, pack_pieces
from keymend.llm.queries import INDEX_BATCHES, PACKING_TOKENIZER, training_labels
from keymend.llm.tokenizing import resolve_tokenizer_path
from keymend.llm.toxicity import drop_toxic, fit_toxicity
from keymend.queries.folder import read_table
from keymend.sources.scratch import create_scratch_folder, scratch_scope, write_and_read


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit a classifier on the labelled documents and drop rows classified as toxic. Rows with empty text are kept."""
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, data_dir)))


def remove_exact_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the smallest id (nulls last)."""
    return DigestIndex(
        spark, str(create_scratch_folder(spark, "digests"))
    ).new_documents(docs, INDEX_BATCHES)


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Rows that share an id are kept or dropped
    together. Rows with a null id or no words are kept.
    """
    return exclude_documents(
        docs, find_near_duplicate_groups(docs).filter("doc_id != component_id")
    )


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item. Each row is matched on its own text, even if its id is null."""
    matches = find_benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    return exclude_documents(docs, matches, text_key=text_key())


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each row into pieces and return their ids, checksums and positions in the packed sequences."""
    pieces = tokenize_into_pieces(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("token_ids")))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `STAGES` on the ``documents`` table, writing each stage's output to shared storage and reading it back."""
    scratch_dir = create_scratch_folder(spark, "pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            docs = write_and_read(stage(spark, docs, data_dir), scratch_dir / name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
