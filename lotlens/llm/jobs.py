"""Jobs that run one corpus operator on a source directory and report results per document or conversation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from lotlens.llm import quality
from lotlens.llm.chat import ChatTemplate, format_reply_trees
from lotlens.llm.corpus import read_corpus, read_documents
from lotlens.llm.decontamination import flag_contaminated
from lotlens.llm.jaccard import cluster_near_duplicates
from lotlens.llm.lines import remove_boilerplate
from lotlens.llm.mixing import assign_round_robin_weights, plan_mix
from lotlens.llm.pii import find_personal_data
from lotlens.llm.reply_trees import turns_to_messages
from lotlens.llm.secret_scan import (
    SECRET_FORMATS,
    bootstrap_samples,
    find_secrets,
    train_randomness_model,
)
from lotlens.llm.substrings import remove_repeated_spans
from lotlens.llm.text import split_words
from lotlens.llm.toxicity import learn_lexicon, score_toxicity


def source_mix(
    spark: SparkSession,
    source: str,
    *,
    share: float = 1.0,
    max_passes: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Report the number of words sampled per document, with source weights 1, 2 and 3 assigned round-robin."""
    docs = read_documents(spark, source)
    return plan_mix(docs, assign_round_robin_weights(docs), share, max_passes, seed)


def benchmark_leaks(
    spark: SparkSession, source: str, *, error_rate: float = 0.1
) -> DataFrame:
    """Flag documents that contain an exact or fuzzy match of a benchmark item."""
    return flag_contaminated(
        read_documents(spark, source),
        read_corpus(spark, source, "benchmark"),
        error_rate,
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score document toxicity with a lexicon trained on 80% of the labels, holding out the rest for evaluation."""
    docs = read_documents(spark, source)
    scored = score_toxicity(
        docs,
        learn_lexicon(
            docs, filter_training_labels(read_corpus(spark, source, "labels"))
        ),
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_matches",
    )


def repeated_passages(
    spark: SparkSession, source: str, *, min_words: int = 20
) -> DataFrame:
    """Count the words in each document that duplicate an earlier passage, and hash the remaining words."""
    deduplicated = remove_repeated_spans(read_documents(spark, source), min_words)
    digest = sha2(array_join(split_words("text"), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def near_duplicates(
    spark: SparkSession, source: str, *, width: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Report each document's near-duplicate cluster and link count."""
    return cluster_near_duplicates(read_documents(spark, source), width, threshold)


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's text statistics, whether it passes the quality rules, and which metrics fail."""
    evaluated = quality.apply_rules(read_documents(spark, source))
    base_failed = arrays_overlap(
        "failed", lit([rule.measure for rule in quality.BASE_RULES])
    )
    reasons = array_join("failed", ",")
    return evaluated.select(
        "doc_id",
        *quality.COUNTS,
        base_failed.alias("base_failed"),
        "kept",
        reasons.alias("failed"),
    )


def personal_data(
    spark: SparkSession, source: str, *, min_score: float = 0.5
) -> DataFrame:
    """Report the PII spans in each document."""
    detections = find_personal_data(read_documents(spark, source), min_score)
    return build_span_report(detections, ["email", "ip", "card", "phone"])


def secret_spans(
    spark: SparkSession, source: str, *, min_score: float = 0.5
) -> DataFrame:
    """Report the spans of passwords, keys and other random-looking tokens in each document."""
    docs = read_documents(spark, source)
    detections = find_secrets(
        docs, train_randomness_model(bootstrap_samples(docs)), min_score
    )
    return build_span_report(
        detections, [secret_format.kind for secret_format in SECRET_FORMATS]
    )


def boilerplate_free_texts(
    spark: SparkSession, source: str, *, min_sites: int = 10
) -> DataFrame:
    """Return each document's text after removing boilerplate lines shared by many sources."""
    cleaned = remove_boilerplate(read_documents(spark, source), min_sites)
    return cleaned.select("doc_id", "n_lines", "n_removed_lines", "text")


def formatted_chats(spark: SparkSession, source: str) -> DataFrame:
    """Format each conversation as training text with a loss mask."""
    return format_reply_trees(
        turns_to_messages(read_corpus(spark, source, "conversations"))
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout split, whose labels are never used for training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def filter_training_labels(labels: DataFrame) -> DataFrame:
    """Return the labels in the training split."""
    return labels.filter(~is_held_out())


def build_span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Summarize each document with a count for each of ``base_kinds``, a digest of their spans, and all spans as text."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    counts = (
        size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in base_kinds
    )
    digest = sha2(serialize_spans(filter_spans(*base_kinds)), 256)
    return detections.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def chat_round_trip(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format linear conversations, parse the output back, and hash the turns and the text within the loss spans."""
    parsed = format_reply_trees(turns_to_messages(conversations), template).select(
        "conv_id",
        template.read_turns(col("text")).alias("turns"),
        template.read_trained(col("text"), col("loss_spans")).alias("trained"),
        length("text").cast("long").alias("formatted_chars"),
    )
    serialized_turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
