"""Build a training mix from raw documents: ``python corpus_pipeline.py SOURCE OUTPUT``.

Each stage takes the Spark session, the previous stage's output, and the source directory. All but the last preserve
the input schema, including any extra columns. Null and blank texts pass every filter and are dropped only by the
mixing stage. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``, keeping the row
whose text sorts last. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from lotlens.llm.corpus import deduplicate_by_id, read_corpus, read_documents
from lotlens.llm.decontamination import drop_contaminated, with_shortened_items
from lotlens.llm.jaccard import drop_near_duplicates
from lotlens.llm.jobs import filter_training_labels
from lotlens.llm.lines import remove_boilerplate
from lotlens.llm.mixing import apply_mix, assign_round_robin_weights, plan_mix
from lotlens.llm.toxicity import drop_toxic, learn_lexicon
from lotlens.session import build_session
from lotlens.sources.output import Output


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the ``labels`` table."""
    docs = deduplicate_by_id(docs)
    return drop_toxic(
        docs,
        learn_lexicon(
            docs, filter_training_labels(read_corpus(spark, sf_dir, "labels"))
        ),
    )


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources from all but their first document, and update ``n_chars``.

    Documents left blank by this step contained only duplicate content and are dropped.
    """
    # Pack the other columns into a struct so the operator's output columns cannot overwrite them.
    passthrough = struct("*").withField("text", lit("")).alias("row")
    cleaned_df = remove_boilerplate(
        docs.select("doc_id", "text", "source", passthrough), keep_first=True
    )
    is_unchanged = col("n_removed_lines") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return (
        cleaned_df.filter(is_unchanged | col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, either in full or as shortened by line deduplication."""
    return drop_contaminated(
        docs, with_shortened_items(read_corpus(spark, sf_dir, "benchmark"))
    )


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy of a document, numbered in ``copy``. Source weights cycle through 1, 2 and 3."""
    docs = deduplicate_by_id(docs)
    return apply_mix(docs, plan_mix(docs, assign_round_robin_weights(docs)))


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_boilerplate),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("mixing", mixed),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table. Each result is written under its stage name and read back."""
    sink = Output(spark, output)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = sink.table(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "source", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="the folder to store each stage's documents in")
    arguments = parser.parse_args()
    run_pipeline(build_session(), arguments.source, arguments.output)
