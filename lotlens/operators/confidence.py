"""Compute confidence from softmax outputs and decide which predictions can be accepted without review."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    get,
    lit,
    map_from_entries,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from lotlens.functions import softmax
from lotlens.functions.values import exact_product
from lotlens.operators.ranking import top_k_per_group, add_row_numbers

# The confidence at which a prediction is accepted when no threshold has been tuned, and the size of the tuning grid.
DEFAULT_THRESHOLD = 0.998
THRESHOLD_STEPS = 500


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows whose ``probs`` are valid probabilities."""
    return scores.filter(softmax.has_valid_probabilities("probs"))


def with_prediction(scores: DataFrame) -> DataFrame:
    """Add ``prediction`` and ``confidence``; both are null where ``probs`` is invalid."""
    is_valid = softmax.has_valid_probabilities("probs")
    return scores.withColumns(
        {
            "prediction": when(is_valid, softmax.predicted_class("probs")),
            "confidence": when(is_valid, softmax.confidence("probs")),
        }
    )


def flag_correct(predictions: DataFrame) -> DataFrame:
    """Add ``correct``; it is null where the label is missing or not a valid class index."""
    has_valid_label = softmax.is_valid_label("label", "probs")
    return predictions.withColumn(
        "correct", when(has_valid_label, col("prediction") == col("label"))
    )


def evaluate_predictions(scores: DataFrame) -> DataFrame:
    """Keep rows with valid probabilities and labels, and add ``prediction``, ``confidence`` and ``correct``."""
    valid_df = filter_valid_scores(scores).filter(
        softmax.is_valid_label("label", "probs")
    )
    return flag_correct(
        valid_df.withColumns(
            {
                "prediction": softmax.predicted_class("probs"),
                "confidence": softmax.confidence("probs"),
            }
        )
    )


def with_top_classes(scores: DataFrame, k: int = 3) -> DataFrame:
    """Add ``class_i`` and ``confidence_i`` for the top ``k`` classes, and the ``margin`` between the top two."""
    # Negate the indices so that the descending sort breaks probability ties by lowest index.
    negated_indices = sequence(lit(0), 1 - size("probs"), lit(-1))
    pairs = sort_array(
        arrays_zip(col("probs"), negated_indices.alias("negated")), asc=False
    )
    columns = {}
    for rank in range(1, k + 1):
        pair = get("_pairs", rank - 1)
        columns |= {
            f"class_{rank}": -pair["negated"],
            f"confidence_{rank}": pair["probs"].cast("double"),
        }
    columns["margin"] = columns["confidence_1"] - get("_pairs", 1)["probs"].cast(
        "double"
    )
    return scores.withColumn("_pairs", pairs).withColumns(columns).drop("_pairs")


def with_confidence_and_margin(scores: DataFrame) -> DataFrame:
    """Keep rows with valid probabilities, and add ``confidence`` and ``margin``."""
    return filter_valid_scores(scores).withColumns(
        {"confidence": softmax.confidence("probs"), "margin": softmax.margin("probs")}
    )


def low_confidence(threshold: float = 0.8) -> Column:
    """Return whether the predicted class's probability is below ``threshold``."""
    return col("confidence") < threshold


def is_uncertain(min_confidence: float = 0.4, min_margin: float = 0.15) -> Column:
    """Return whether the prediction's confidence or margin is below its minimum."""
    return (col("confidence") < min_confidence) | (col("margin") < min_margin)


def rank_by_confidence(
    predictions: DataFrame, by: Sequence[str], key: str, k: int | None = None
) -> DataFrame:
    """Add ``place``, each row's rank in its group by descending confidence, optionally keeping only the top ``k``."""
    order_by = [desc("confidence"), key]
    return (
        add_row_numbers(predictions, order_by, by)
        if k is None
        else top_k_per_group(predictions, by, order_by, k)
    )


def sweep_thresholds(
    predictions: DataFrame, by: Sequence[str], n_steps: int = THRESHOLD_STEPS
) -> DataFrame:
    """Compute each group's acceptance rates for hits and errors at evenly spaced thresholds from 0 to 1.

    A single pass buckets each row by the highest threshold it meets, then a cumulative sum runs down the grid, so no
    window exceeds ``n_steps`` rows. ``is_best`` marks the lowest threshold that maximizes ``hit_rate - error_rate``.
    """
    max_step = n_steps - 1
    step = col("step")
    confidence = col("confidence")
    nearest_step = floor(confidence * max_step + 0.5).cast("int")
    bucket = when(nearest_step / max_step <= confidence, nearest_step).otherwise(
        nearest_step - 1
    )
    counts = predictions.groupBy(*by, bucket.alias("step")).agg(
        struct(
            count_if("correct").alias("hits"), count_if(~col("correct")).alias("errors")
        ).alias("tally")
    )
    count_maps = counts.groupBy(*by).agg(
        map_from_entries(collect_list(struct("step", "tally"))).alias("tallies")
    )
    grid = count_maps.withColumn(
        "step", explode(sequence(lit(0), lit(max_step)))
    ).select(
        *by,
        "step",
        *(
            coalesce(col("tallies")[step][name], lit(0)).alias(name)
            for name in ("hits", "errors")
        ),
    )
    group_window = Window.partitionBy(*by)
    cumulative_window = group_window.orderBy(desc("step")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    accepted_counts = grid.select(
        *by,
        "step",
        *(
            F.sum(name).over(cumulative_window).alias(f"kept_{name}")
            for name in ("hits", "errors")
        ),
        *(F.sum(name).over(group_window).alias(name) for name in ("hits", "errors")),
    )
    hit_rate = try_divide("kept_hits", "hits")
    error_rate = try_divide("kept_errors", "errors")
    # Cross-multiply to compare rate differences exactly, so that rounding cannot break a tie.
    scaled_difference = exact_product("kept_hits", "errors") - exact_product(
        "kept_errors", "hits"
    )
    best_step = min_by(step, struct(-scaled_difference, step)).over(group_window)
    return accepted_counts.select(
        *by,
        "step",
        (step / max_step).alias("threshold"),
        hit_rate.alias("hit_rate"),
        error_rate.alias("error_rate"),
        (hit_rate - error_rate).alias("difference"),
        ((col("hits") > 0) & (col("errors") > 0) & (step == best_step)).alias(
            "is_best"
        ),
    )


def best_threshold(curve: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's best threshold. Groups with no hits or no errors are omitted."""
    return curve.filter("is_best").select(*by, "threshold")


def route_predictions(
    predictions: DataFrame, threshold: Column | float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``route``: ``automatic`` if confidence is at or above the threshold, ``review`` if it is lower or null."""
    return predictions.withColumn(
        "route", when(col("confidence") >= threshold, "automatic").otherwise("review")
    )


def summarize_routing(routed: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarize each group's routing volumes and the error rate of its labelled automatic decisions."""
    is_automatic = col("route") == "automatic"
    n_errors = count_if(is_automatic & ~col("correct"))
    error_percent = try_divide(
        100 * n_errors, count_if(is_automatic & col("correct").isNotNull())
    )
    return routed.groupBy(*by).agg(
        count("*").alias("n"),
        count_if(is_automatic).alias("n_automatic"),
        n_errors.alias("n_automatic_errors"),
        error_percent.alias("error_percent"),
        (10 * error_percent).alias("errors_per_1000"),
        (100 * count_if(~is_automatic) / count("*")).alias("review_percent"),
    )


def project_volume(summary: DataFrame, n_photos: int) -> DataFrame:
    """Add the expected number of automatic decisions and errors for a volume of ``n_photos``."""
    return summary.withColumns(
        {
            "projected_automatic": n_photos * col("n_automatic") / col("n"),
            "projected_errors": n_photos * col("n_automatic_errors") / col("n"),
        }
    )
