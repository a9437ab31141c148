"""Jobs that evaluate stored photo classifier predictions and decide which to accept automatically."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, array_size, coalesce, col, explode, lit

from lotlens.operators import confidence, distributions, evaluation
from lotlens.operators.confidence import DEFAULT_THRESHOLD
from lotlens.operators.joins import lookup_join, union_by_name
from lotlens.operators.labels import build_label_table
from lotlens.operators.profiling import preview
from lotlens.operators.ranking import add_row_numbers
from lotlens.session import materialize, ensure_parallelism
from lotlens.sources.output import Output
from lotlens.sources.tables import read_table

_MODEL = ["model_tag"]


def _read_scores(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "photo_scores")


def _read_evaluated_scores(spark: SparkSession, source: str) -> DataFrame:
    return confidence.evaluate_predictions(_read_scores(spark, source))


def _unpivot_measures(scores: DataFrame) -> DataFrame:
    return confidence.with_confidence_and_margin(scores).unpivot(
        ["score_id", *_MODEL], ["confidence", "margin"], "measure", "value"
    )


def preview_predictions(spark: SparkSession, source: str, *, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows of the predictions table."""
    scores = _read_scores(spark, source).select(
        "score_id", "model_tag", "path", "label", array_size("probs").alias("n_probs")
    )
    return preview(scores, ["score_id"], n)


def top_classes(spark: SparkSession, source: str) -> DataFrame:
    """Return the top three classes of each softmax output, the top-1 margin, and whether the top class is correct."""
    ranked = confidence.with_top_classes(
        confidence.filter_valid_scores(_read_scores(spark, source))
    )
    top_cols = [
        f"{column}_{rank}" for rank in (1, 2, 3) for column in ("class", "confidence")
    ]
    evaluated = confidence.flag_correct(ranked.withColumn("prediction", col("class_1")))
    return evaluated.select("score_id", *top_cols, "margin", "correct")


def doubtful_predictions(spark: SparkSession, source: str) -> DataFrame:
    """List predictions with low confidence or a small margin between the top two classes."""
    flags = {
        "is_low": confidence.low_confidence(),
        "is_doubtful": confidence.is_uncertain(),
    }
    flagged = confidence.with_confidence_and_margin(
        _read_scores(spark, source)
    ).withColumns(flags)
    return flagged.filter("is_low OR is_doubtful").select(
        "score_id", "model_tag", "path", "confidence", "margin", *flags
    )


def confusion_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Count predictions by true and predicted class for each model."""
    return evaluation.confusion_counts(_read_evaluated_scores(spark, source), _MODEL)


def classification_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each model's per-class precision, recall, F1 and support, plus averages and overall accuracy."""
    class_names = build_label_table(
        read_table(spark, source, "fruit_types"), "name"
    ).toDF("class", "class_name")
    report = evaluation.report_lines(
        _read_evaluated_scores(spark, source), _MODEL
    ).join(class_names, "class", "left")
    return report.select(
        "model_tag", "line", "class_name", "precision", "recall", "f1", "support"
    )


def accuracy_and_loss(spark: SparkSession, source: str) -> DataFrame:
    """Compare models by accuracy, cross-entropy, and confidence overlap between correct and incorrect predictions."""
    return evaluation.fit_quality(_read_evaluated_scores(spark, source), _MODEL)


def confidence_histograms(
    spark: SparkSession, source: str, *, bins: int = 50
) -> DataFrame:
    """Compute histograms of each model's confidence and margin."""
    return distributions.histogram(
        _unpivot_measures(_read_scores(spark, source)),
        "value",
        [*_MODEL, "measure"],
        "score_id",
        bins,
    )


def confidence_density(
    spark: SparkSession, source: str, *, points: int = 200
) -> DataFrame:
    """Compute kernel density estimates of each model's confidence and margin."""
    measures = _unpivot_measures(
        ensure_parallelism(_read_scores(spark, source), "score_id")
    )
    return distributions.kernel_density(
        measures, "value", [*_MODEL, "measure"], "score_id", points
    )


def confident_errors(spark: SparkSession, source: str, *, k: int = 10) -> DataFrame:
    """List each model's ``k`` most confident misclassifications, which no threshold would catch."""
    errors = confidence.rank_by_confidence(
        _read_evaluated_scores(spark, source).filter("NOT correct"),
        _MODEL,
        "score_id",
        k,
    )
    return errors.select(
        "model_tag", "place", "score_id", "path", "label", "prediction", "confidence"
    )


def confidence_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank each model's correct and incorrect predictions separately by descending confidence."""
    evaluated = _read_evaluated_scores(spark, source).select(
        "score_id", "model_tag", "correct", "confidence"
    )
    return confidence.rank_by_confidence(evaluated, [*_MODEL, "correct"], "score_id")


def threshold_sweep(spark: SparkSession, source: str) -> DataFrame:
    """Compute acceptance rates of correct and incorrect predictions per threshold, and flag each model's best one."""
    return confidence.sweep_thresholds(_read_evaluated_scores(spark, source), _MODEL)


def routing_summary(
    spark: SparkSession,
    source: str,
    *,
    threshold: float = DEFAULT_THRESHOLD,
    monthly_photos: int = 70_000,
) -> DataFrame:
    """Summarize auto-accepted predictions and their errors at a fixed threshold, projected to monthly volume."""
    summary = confidence.summarize_routing(
        confidence.route_predictions(_read_evaluated_scores(spark, source), threshold),
        _MODEL,
    )
    return confidence.project_volume(summary, monthly_photos)


def _select_thresholds(
    scores: DataFrame, curves: DataFrame, group_cols: Sequence[str] = _MODEL
) -> DataFrame:
    """Return the best threshold for each group, falling back to the default if its curve has none."""
    candidates = union_by_name(
        [scores.select(*group_cols), confidence.best_threshold(curves, group_cols)]
    )
    return candidates.groupBy(*group_cols).agg(
        coalesce(F.max("threshold"), lit(DEFAULT_THRESHOLD)).alias("threshold")
    )


def _route_predictions(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    predictions = confidence.flag_correct(confidence.with_prediction(scores)).drop(
        "probs"
    )
    return confidence.route_predictions(
        lookup_join(predictions, thresholds, _MODEL, spread_by=["score_id"]),
        col("threshold"),
    )


def best_threshold_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each model's best threshold, how many predictions it auto-accepts, and how many of those are errors."""
    scores = _read_scores(spark, source)
    routed = _route_predictions(
        scores, _select_thresholds(scores, threshold_sweep(spark, source))
    )
    return confidence.summarize_routing(routed, [*_MODEL, "threshold"])


def cross_validate_threshold(
    spark: SparkSession, source: str, output: str | None = None, *, folds: int = 3
) -> DataFrame:
    """Cross-validate each model's threshold, reporting error and review rates on held-out photos.

    Paths are assigned to folds round-robin in code point order, so all scores for a photo share a fold. Each fold is
    routed using the threshold tuned on the other folds. Writes ``held_out_thresholds``.
    """
    evaluated = materialize(
        _read_evaluated_scores(spark, source).select(
            "score_id", *_MODEL, "path", "confidence", "correct"
        )
    )
    numbered_paths = add_row_numbers(evaluated.select("path").distinct(), ["path"])
    path_folds = numbered_paths.select(
        "path", ((col("place") - 1) % folds).cast("int").alias("fold")
    )
    held_out = materialize(
        lookup_join(evaluated, path_folds, ["path"], spread_by=["score_id"])
    )
    group_cols = [*_MODEL, "fold"]
    tuning = held_out.withColumn(
        "fold", explode(array_remove(lit(list(range(folds))), col("fold")))
    )
    thresholds = _select_thresholds(
        held_out, confidence.sweep_thresholds(tuning, group_cols), group_cols
    )
    routed = confidence.route_predictions(
        lookup_join(held_out, thresholds, group_cols, spread_by=["score_id"]),
        col("threshold"),
    )
    n_tuning = F.sum("n").over(Window.partitionBy(*_MODEL)) - col("n")
    metric_cols = (
        "threshold",
        "n",
        "n_automatic",
        "n_automatic_errors",
        "error_percent",
        "review_percent",
    )
    report = confidence.summarize_routing(routed, [*group_cols, "threshold"]).select(
        *group_cols, n_tuning.alias("n_tuning"), *metric_cols
    )
    return Output(spark, output).table("held_out_thresholds", report)


def tune_and_route(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    tune_on: str | None = None,
) -> DataFrame:
    """Select each model's best threshold, then route its predictions to automatic acceptance or review.

    If ``tune_on`` is set, thresholds are tuned on that source's scores to avoid optimistic bias in the report.
    Writes ``threshold_curves``, ``thresholds``, ``accepted``, ``review_queue`` and ``routing_report``.
    """
    out = Output(spark, output)
    scores = _read_scores(spark, source)
    curves = out.table("threshold_curves", threshold_sweep(spark, tune_on or source))
    routed = materialize(
        _route_predictions(
            scores, out.table("thresholds", _select_thresholds(scores, curves))
        )
    )
    out.tables(
        {
            "accepted": routed.filter(col("route") == "automatic"),
            "review_queue": routed.filter(col("route") == "review"),
            "routing_report": confidence.summarize_routing(
                routed, [*_MODEL, "threshold"]
            ),
        }
    )
    return routed.select(
        "score_id", "model_tag", "prediction", "confidence", "threshold", "route"
    )
