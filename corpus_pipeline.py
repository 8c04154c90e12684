"""From raw documents to packed training sequences: drop toxic ones, strip boilerplate, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output and the input table directory. Stages process texts of
any length without truncation and return empty output for empty input. All but the last preserve their input columns,
regardless of column names. Usage: spark-submit corpus_pipeline.py --inputs <folder> --output <folder>
"""

import argparse
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm.line_dedup import remove_boilerplate
from candlemill.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from candlemill.llm.near_dedup import drop_near_duplicates
from candlemill.llm.packing import pack_sequences
from candlemill.llm.queries import SOURCE_WEIGHTS, read_table, read_training_labels
from candlemill.llm.rows import ROW_COLUMN, WORD_PATTERN, pack_rows, unpack_rows
from candlemill.llm.toxicity import drop_toxic, train_toxicity
from candlemill.session import build_session
from candlemill.storage import files
from candlemill.storage.scratch import create_scratch_dir, scratch_scope


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the `labels` table and drop documents that score 0.5 or higher.

    The score depends only on the text, so duplicate rows are kept or dropped together. Null and empty texts are kept.
    """
    return drop_toxic(docs, train_toxicity(docs, read_training_labels(spark, sf_dir)))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more sources, except from each line's lowest-ID documents, and update `n_chars`.

    Documents left with no words after removal are dropped. Those with no lines removed pass through unchanged, even if
    null or empty. Null counts as a single source, and duplicate rows are preserved.
    """
    packed_df = pack_rows(
        docs, **{name: F.col(name) for name in ("doc_id", "source", "text")}
    )
    # The text is also a top-level column, so clear it in the packed struct to avoid shuffling it twice.
    cleaned_df = remove_boilerplate(
        packed_df.withColumn(ROW_COLUMN, F.col(ROW_COLUMN).withField("text", F.lit("")))
    )
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col(ROW_COLUMN)["n_chars"]).otherwise(
        F.length("text")
    )
    filtered_df = cleaned_df.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN))
    return unpack_rows(filtered_df.withColumn("n_chars", n_chars), "text", "n_chars")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID row (nulls last) of each near-duplicate cluster, collapsing duplicate rows into one.

    Null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that word counts per source follow the cyclic weights 5, 2, 1 (null source last).

    Duplicate rows count once, and null and empty texts are dropped.
    """
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 words, splitting only those that exceed the limit.

    Duplicate rows go to different sequences. Rows with a null ID or source are packed; null and empty texts are skipped.
    """
    return pack_sequences(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", filter_toxicity),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", deduplicate),
    ("mixing", mix),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the packed sequences.

    Each stage writes its output under `<output_dir>/<stage>` (scratch storage by default), then its intermediate tables
    are removed. Rerunning with the `output_dir` of an interrupted run resumes after the last completed stage.
    """
    output_dir = output_dir or create_scratch_dir(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = _load_or_compute(
            spark, f"{output_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def _load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the output in `folder`, computing it first unless it is marked complete.

    Each attempt writes to its own subdirectory, so nothing needs to be deleted.
    """
    marker_path = f"{folder}/_COMPLETE"
    if not files.is_file(spark, marker_path):
        attempt_id = uuid.uuid4().hex
        with scratch_scope():
            compute().write.parquet(f"{folder}/{attempt_id}")
        files.create_text(spark, marker_path, attempt_id)
    return spark.read.parquet(f"{folder}/{files.read_text(spark, marker_path)}")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--inputs", required=True, help="the folder of the tables documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the result of each stage"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.inputs, arguments.output)
