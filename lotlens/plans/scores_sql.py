"""DuckDB SQL reference queries for the score jobs."""

USABLE_SCORES = """
    SELECT *, list_max(probs)::DOUBLE AS confidence, (list_position(probs, list_max(probs)) - 1)::INT AS prediction,
        confidence - list_reverse_sort(probs)[2]::DOUBLE AS margin,
        CASE WHEN label >= 0 AND label < len(probs) THEN prediction = label END AS correct
    FROM photo_scores WHERE len(probs) >= 2 AND len(list_filter(probs, lambda p: p BETWEEN 0 AND 1)) = len(probs)
"""
_JUDGED = f"FROM ({USABLE_SCORES}) WHERE correct IS NOT NULL"
_CLASSES = "SELECT DISTINCT model_tag, unnest([label, prediction]) AS class FROM judged"
_MEASURES = f"""
    SELECT *, min(v) OVER curve AS lo, max(v) OVER curve AS hi,
        stddev_samp(v) OVER curve * pow(count(*) OVER curve, -0.2) AS h
    FROM (
        SELECT model_tag, unnest(['confidence', 'margin']) AS measure, unnest([confidence, margin]) AS v
        FROM ({USABLE_SCORES})
    ) WINDOW curve AS (PARTITION BY model_tag, measure)
"""

PREVIEW_PREDICTIONS = """
    SELECT score_id, model_tag, path, label, len(probs)::INT AS n_probs FROM photo_scores ORDER BY score_id LIMIT 5
"""

TOP_CLASSES = f"""
    SELECT score_id, classes[1] AS class_1, probs[classes[1] + 1]::DOUBLE AS confidence_1,
        classes[2] AS class_2, probs[classes[2] + 1]::DOUBLE AS confidence_2,
        classes[3] AS class_3, probs[classes[3] + 1]::DOUBLE AS confidence_3, margin, correct
    FROM ({USABLE_SCORES}) JOIN (
        SELECT score_id, list(class::INT ORDER BY p DESC, class) AS classes
        FROM (SELECT score_id, unnest(probs) AS p, unnest(range(len(probs))) AS class FROM photo_scores) GROUP BY ALL
    ) USING (score_id)
"""

DOUBTFUL_PREDICTIONS = f"""
    SELECT score_id, model_tag, path, confidence, margin,
        confidence < 0.8 AS is_low, confidence < 0.4 OR margin < 0.15 AS is_doubtful
    FROM ({USABLE_SCORES}) WHERE is_low OR is_doubtful
"""

CONFUSION_MATRIX = f"""
    WITH judged AS ({_JUDGED}), classes AS ({_CLASSES})
    SELECT model_tag, label, prediction, count(score_id) AS n
    FROM (SELECT model_tag, a.class AS label, b.class AS prediction FROM classes a JOIN classes b USING (model_tag))
    LEFT JOIN judged USING (model_tag, label, prediction) GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"""
    WITH judged AS ({_JUDGED}), classes AS ({_CLASSES}),
    rates AS (
        SELECT model_tag, class, coalesce(avg(correct::INT) FILTER (prediction = class), 0) AS p,
            coalesce(avg(correct::INT) FILTER (label = class), 0) AS r, count(*) FILTER (label = class) AS support
        FROM classes JOIN judged USING (model_tag) GROUP BY ALL
    ),
    lines AS (SELECT *, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f FROM rates)
    SELECT model_tag, class::VARCHAR AS line,
        (SELECT list(name ORDER BY name) FROM fruit_types)[class + 1] AS class_name,
        p AS "precision", r AS recall, f AS f1, support
    FROM lines
    UNION ALL SELECT model_tag, 'macro', NULL, avg(p), avg(r), avg(f), sum(support)::BIGINT FROM lines GROUP BY 1
    UNION ALL SELECT model_tag, 'weighted', NULL, weighted_avg(p, support), weighted_avg(r, support),
        weighted_avg(f, support), sum(support)::BIGINT FROM lines GROUP BY 1
    UNION ALL SELECT model_tag, 'accuracy', NULL, avg(correct::INT), avg(correct::INT), avg(correct::INT), count(*)
        FROM judged GROUP BY 1
"""

ACCURACY_AND_LOSS = f"""
    SELECT model_tag, count(*) AS n, avg(correct::INT) AS accuracy,
        avg(-ln(greatest(probs[label + 1]::DOUBLE, 1e-7))) AS loss,
        min(confidence) FILTER (correct) AS min_hit_confidence,
        max(confidence) FILTER (NOT correct) AS max_error_confidence
    FROM ({_JUDGED}) GROUP BY ALL
"""

CONFIDENCE_HISTOGRAMS = f"""
    SELECT model_tag, measure, bin, lo + bin * (hi - lo) / 50 AS bin_start,
        count(*) FILTER (bin = CASE WHEN hi = lo THEN 0 ELSE least(floor(50 * (v - lo) / (hi - lo)), 49) END) AS n
    FROM (SELECT *, unnest(range(50))::INT AS bin FROM ({_MEASURES})) GROUP BY ALL
"""

CONFIDENCE_DENSITY = f"""
    SELECT model_tag, measure, point, x, avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM (
        SELECT *, lo + point * (hi - lo) / 199 AS x
        FROM (SELECT *, unnest(range(200))::INT AS point FROM ({_MEASURES}) WHERE hi > lo)
    ) GROUP BY ALL
"""

CONFIDENCE_RANKING = f"""
    SELECT score_id, model_tag, correct, confidence,
        row_number() OVER (PARTITION BY model_tag, correct ORDER BY confidence DESC, score_id) AS place
    FROM ({_JUDGED})
"""

CONFIDENT_ERRORS = f"""
    SELECT model_tag, row_number() OVER (PARTITION BY model_tag ORDER BY confidence DESC, score_id)::INT AS place,
        score_id, path, label, prediction, confidence
    FROM ({_JUDGED}) WHERE NOT correct QUALIFY place <= 10
"""

THRESHOLD_SWEEP = f"""
    WITH rates AS (
        SELECT model_tag, step, step / 499 AS threshold,
            avg((confidence >= step / 499)::INT) FILTER (correct) AS hit_rate,
            avg((confidence >= step / 499)::INT) FILTER (NOT correct) AS error_rate
        FROM (SELECT *, unnest(range(500))::INT AS step FROM ({_JUDGED})) GROUP BY ALL
    )
    SELECT *, hit_rate - error_rate AS difference,
        difference IS NOT NULL AND row_number() OVER (
            PARTITION BY model_tag ORDER BY round(hit_rate - error_rate, 13) DESC, step
        ) = 1 AS is_best
    FROM rates
"""

ROUTING_SUMMARY = f"""
    SELECT *, 100 * n_automatic_errors / nullif(n_automatic, 0) AS error_percent, 10 * error_percent AS errors_per_1000,
        100 * (n - n_automatic) / n AS review_percent,
        70000 * n_automatic / n AS projected_automatic, 70000 * n_automatic_errors / n AS projected_errors
    FROM (
        SELECT model_tag, count(*) AS n, count(*) FILTER (confidence >= 0.998) AS n_automatic,
            count(*) FILTER (confidence >= 0.998 AND NOT correct) AS n_automatic_errors
        FROM ({_JUDGED}) GROUP BY ALL
    )
"""

TUNE_AND_ROUTE = f"""
    SELECT score_id, model_tag, prediction, confidence, coalesce(best, 0.998) AS threshold,
        CASE WHEN confidence >= threshold THEN 'automatic' ELSE 'review' END AS route
    FROM photo_scores LEFT JOIN ({USABLE_SCORES}) USING (score_id, model_tag)
    LEFT JOIN (SELECT model_tag, threshold AS best FROM ({THRESHOLD_SWEEP}) WHERE is_best) USING (model_tag)
"""

BEST_THRESHOLD_REPORT = f"""
    SELECT model_tag, threshold, count(*) AS n, count(*) FILTER (route = 'automatic') AS n_automatic,
        count(*) FILTER (route = 'automatic' AND NOT correct) AS n_automatic_errors,
        100 * avg((NOT correct)::INT) FILTER (route = 'automatic') AS error_percent,
        10 * error_percent AS errors_per_1000, 100 * avg((route = 'review')::INT) AS review_percent
    FROM ({TUNE_AND_ROUTE}) LEFT JOIN (SELECT score_id, correct FROM ({USABLE_SCORES})) USING (score_id)
    GROUP BY model_tag, threshold
"""

CROSS_VALIDATE_THRESHOLD = f"""
    WITH judged AS (SELECT *, ((dense_rank() OVER (ORDER BY path) - 1) % 3)::INT AS fold FROM ({_JUDGED})),
    curves AS (
        SELECT model_tag, other::INT AS fold, step, count(*) AS n_tuning,
            count(*) FILTER (correct) AS hits, count(*) FILTER (NOT correct) AS errors,
            count(*) FILTER (correct AND confidence >= step / 499) * errors
                - count(*) FILTER (NOT correct AND confidence >= step / 499) * hits AS lead
        FROM judged, range(3) AS folds(other), range(500) AS steps(step) WHERE judged.fold <> other GROUP BY 1, 2, 3
    ),
    tuned AS (
        SELECT model_tag, fold, n_tuning, if(hits * errors > 0, step / 499, NULL) AS best FROM curves
        QUALIFY row_number() OVER (PARTITION BY model_tag, fold ORDER BY lead DESC, step) = 1
    )
    SELECT model_tag, fold, coalesce(n_tuning, 0) AS n_tuning, threshold, count(*) AS n,
        count(*) FILTER (confidence >= threshold) AS n_automatic,
        count(*) FILTER (confidence >= threshold AND NOT correct) AS n_automatic_errors,
        100 * n_automatic_errors / nullif(n_automatic, 0) AS error_percent,
        100 * (n - n_automatic) / n AS review_percent
    FROM (SELECT *, coalesce(best, 0.998) AS threshold FROM judged LEFT JOIN tuned USING (model_tag, fold))
    GROUP BY 1, 2, 3, 4
"""
