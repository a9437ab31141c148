"""DuckDB SQL reference queries for the data-quality jobs."""

from lotlens.operators.star import DIMENSIONS
from lotlens.plans.ingestion_sql import CLEAN_TRADE_RECORDS
from lotlens.sources.tables import SCHEMAS

_RECORDS_ONCE = "SELECT DISTINCT * FROM trade_records"
_BIN = "CASE WHEN hi = lo THEN 0 ELSE least(floor(50 * (weight - lo) / (hi - lo)), 49) END::INT"

IDENTIFIER_PATTERNS = r"""
    SELECT regexp_replace(regexp_replace(item_id, '\p{L}', 'A', 'g'), '[0-9]', '9', 'g') AS pattern,
        count(*) AS n_rows, count(DISTINCT item_id) AS n_ids, min(item_id) AS example
    FROM trade_records GROUP BY ALL
"""

_MEASURED_COLUMNS = {
    "CASE WHEN isfinite({0}::DOUBLE) THEN {0}::DOUBLE END AS number": (
        "record_id",
        "weight",
        "cost",
        "price",
    ),
    "{0}::DATE AS day": ("received_at", "purchase_date", "sale_date"),
    "length({0})::INT AS length": (
        *("item_id", "fruit_type", "brand", "supplier", "store"),
        *("scale_code", "photo_path", "remark"),
    ),
}
_CELLS = " UNION ALL BY NAME ".join(
    f"SELECT '{column}' AS column_name, {column} IS NULL AS is_null, {measure.format(column)} FROM trade_records"
    for measure, columns in _MEASURED_COLUMNS.items()
    for column in columns
)

COLUMN_RANGES = f"""
    SELECT column_name, count(is_null) AS n_rows, count(*) FILTER (is_null) AS n_null,
        min(number) AS min_number, max(number) AS max_number, min(day) AS min_date, max(day) AS max_date,
        min(length) AS min_length, max(length) AS max_length
    FROM (SELECT column_name FROM (DESCRIBE trade_records)) LEFT JOIN ({_CELLS}) USING (column_name) GROUP BY ALL
"""

DATE_GAPS = """
    WITH days AS (
        SELECT 'purchase_date' AS date_column, purchase_date AS day FROM trade_records
        UNION SELECT 'sale_date', sale_date FROM trade_records
    ),
    steps AS (SELECT *, lead(day) OVER (PARTITION BY date_column ORDER BY day) AS next_day FROM days)
    SELECT date_column, day + 1 AS gap_start, next_day - 1 AS gap_end, (next_day - day - 1)::INT AS n_days
    FROM steps WHERE next_day - day > 1
"""

DUPLICATE_RECORDS = """
    SELECT trim(item_id, ' ') AS item_id, count(*) AS n_rows, count(DISTINCT record_id) AS n_records,
        count(DISTINCT (fruit_type, brand, supplier, store, weight, purchase_date, cost, sale_date, price))
            AS n_versions,
        first(record_id ORDER BY received_at DESC, record_id DESC) AS survivor_id
    FROM trade_records WHERE trim(item_id, ' ') <> '' GROUP BY 1 HAVING count(*) > 1
"""

DAILY_TONNAGE = f"""
    SELECT sale_date, count(*) AS n_items, count(weight) AS n_weighed, coalesce(sum(weight), 0) / 1e6 AS tonnes
    FROM ({CLEAN_TRADE_RECORDS}) WHERE sale_date IS NOT NULL GROUP BY ALL
"""

WEIGHT_HISTOGRAM = f"""
    WITH used AS (
        SELECT fruit_type, weight, min(weight) OVER () AS lo, max(weight) OVER () AS hi
        FROM ({_RECORDS_ONCE}) WHERE isfinite(weight)
    ),
    scoped AS (SELECT 'type' AS scope, * FROM used UNION ALL SELECT 'all', NULL, weight, lo, hi FROM used),
    tried AS (SELECT *, unnest(range(50))::INT AS bin FROM scoped)
    SELECT scope, fruit_type, bin, lo + bin * (hi - lo) / 50 AS bin_start, count(*) FILTER (bin = {_BIN}) AS n
    FROM tried GROUP BY ALL
"""

WEIGHT_VS_BASELINE = f"""
    WITH used AS (
        SELECT *, min(weight) OVER () AS lo, max(weight) OVER () AS hi
        FROM (
            SELECT true AS is_new, weight FROM ({CLEAN_TRADE_RECORDS}) UNION ALL SELECT false, weight FROM product_facts
        ) WHERE isfinite(weight)
    ),
    counted AS (
        SELECT bin, lo + bin * (hi - lo) / 50 AS bin_start,
            count(*) FILTER (is_new AND bin = {_BIN}) AS observed,
            count(*) FILTER (NOT is_new AND bin = {_BIN}) AS baseline
        FROM (SELECT *, unnest(range(50))::INT AS bin FROM used) GROUP BY ALL
    )
    SELECT *, (observed - expected) ** 2 / nullif(expected, 0) AS chi_square
    FROM (SELECT *, baseline * sum(observed) OVER () / nullif(sum(baseline) OVER (), 0) AS expected FROM counted)
"""

WEIGHT_REVIEW = f"""
    WITH readings AS (
        SELECT * REPLACE (CASE WHEN isfinite(weight) THEN weight END AS weight) FROM ({_RECORDS_ONCE})
    ),
    quartiles AS (
        SELECT fruit_type AS fenced_type, quantile_cont(weight, 0.25) AS q1, quantile_cont(weight, 0.75) AS q3
        FROM readings WHERE weight > 0 GROUP BY ALL
    )
    SELECT record_id, item_id, fruit_type, weight,
        CASE WHEN weight IS NULL THEN 'missing' WHEN weight <= 0 THEN 'non_positive'
             WHEN weight < q1 - 1.5 * (q3 - q1) THEN 'low' WHEN weight > q3 + 1.5 * (q3 - q1) THEN 'high' END AS reason,
        photo_path, octet_length(content)::BIGINT AS photo_bytes
    FROM readings LEFT JOIN quartiles ON fruit_type IS NOT DISTINCT FROM fenced_type
    LEFT JOIN photo_files ON path = photo_path WHERE reason IS NOT NULL
"""

SCALE_BIAS_ESTIMATE = f"""
    SELECT scale_code, count(*) AS n,
        CASE WHEN count(DISTINCT typical) > 1 THEN regr_slope(weight, typical) END AS gain,
        CASE WHEN count(DISTINCT typical) > 1 THEN regr_intercept(weight, typical) END AS offset_grams
    FROM (
        SELECT *, median(weight) OVER (PARTITION BY fruit_type) AS typical FROM ({_RECORDS_ONCE})
        WHERE isfinite(weight) AND weight > 0 AND scale_code IS NOT NULL AND fruit_type IS NOT NULL
    ) GROUP BY ALL
"""

CORRECT_SCALE_READINGS = f"""
    SELECT record_id, scale_code, reading,
        CASE WHEN scale_code = 'B07' AND reading <> 0 THEN (abs(reading) + 35) / 0.94 ELSE abs(reading) END
            AS corrected,
        coalesce(reading < 0, false) AS sign_fixed, coalesce(scale_code = 'B07' AND reading <> 0, false) AS scale_fixed
    FROM (SELECT *, CASE WHEN isfinite(weight) THEN weight END AS reading FROM ({_RECORDS_ONCE}))
"""

TABLE_SHAPES = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE {name}))::INT AS n_columns
        FROM {name}"""
    for name in SCHEMAS
)

_SOLD = "(store IS NOT NULL OR sale_date IS NOT NULL OR price IS NOT NULL)"
_DIMENSIONS = {dimension.column: dimension.table for dimension in DIMENSIONS}
_FAULTS = {
    **{
        name: f"{name} NOT IN (SELECT name FROM {table}) THEN 'unknown_name'"
        for name, table in _DIMENSIONS.items()
    },
    **{
        name: f"{name} <= 0 THEN 'non_positive'" for name in ("weight", "cost", "price")
    },
    "sale_date": "sale_date < purchase_date THEN 'before_purchase'",
    "purchase_date": "false THEN NULL",
}


def _build_field_check_sql(name: str) -> str:
    is_required_sql = _SOLD if name in ("store", "sale_date", "price") else "true"
    suggestion_sql = f"SELECT min(name) FROM {_DIMENSIONS.get(name)} WHERE lower(name) = lower({name})"
    return f"""
        SELECT item_id, '{name}' AS field, record_id,
            CASE WHEN {name} IS NULL THEN if({is_required_sql}, 'missing', NULL) WHEN {_FAULTS[name]} END AS problem,
            ({suggestion_sql if name in _DIMENSIONS else "NULL"})::VARCHAR AS suggestion
        FROM items
    """


AUDIT_TRADE_RECORDS = f"""
    WITH items AS ({CLEAN_TRADE_RECORDS}) FROM ({" UNION ALL ".join(map(_build_field_check_sql, _FAULTS))}) WHERE problem IS NOT NULL
"""
