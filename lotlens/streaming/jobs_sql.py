"""DuckDB reference queries that compute the streaming jobs' final results from the full input tables."""

from lotlens.plans.ingestion_sql import CLEAN_TRADE_RECORDS, CURRENT_DOCUMENTS
from lotlens.plans.scores_sql import USABLE_SCORES

STREAM_JSON_UPSERT = CURRENT_DOCUMENTS

STREAM_STORE_TONNAGE = f"""
    SELECT sale_date, store, count(*) AS n_items, coalesce(sum(weight), 0) / 1e6 AS tonnes
    FROM ({CLEAN_TRADE_RECORDS}) WHERE sale_date IS NOT NULL GROUP BY ALL
"""

STREAM_REVIEW_QUEUE = f"""
    SELECT model_tag, path, score_id, confidence,
        CASE WHEN confidence IS NULL THEN 'no_score' WHEN confidence < 0.998 THEN 'low_confidence' END AS reason
    FROM photo_scores LEFT JOIN (SELECT score_id, confidence FROM ({USABLE_SCORES})) USING (score_id)
    QUALIFY reason IS NOT NULL
        AND row_number() OVER (PARTITION BY model_tag, path ORDER BY scored_at DESC, score_id DESC) = 1
"""
