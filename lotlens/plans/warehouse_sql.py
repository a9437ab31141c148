"""DuckDB SQL reference queries for the warehouse jobs."""

from lotlens.operators.star import DIMENSIONS
from lotlens.plans.ingestion_sql import CLEAN_TRADE_RECORDS, CURRENT_DOCUMENTS

_ITEMS_WITH_IDS = """
    SELECT item_id, weight,
        (SELECT id FROM members WHERE dimension = 'type' AND name = fruit_type) AS type_id,
        (SELECT id FROM members WHERE dimension = 'brand' AND name = brand) AS brand_id,
        purchase_date, cost,
        (SELECT id FROM members WHERE dimension = 'supplier' AND name = supplier) AS supplier_id,
        sale_date, price,
        (SELECT id FROM members WHERE dimension = 'store' AND name = store) AS store_id,
        sale_date IS NOT NULL OR price IS NOT NULL OR store IS NOT NULL AS sold
    FROM items
"""
_NEW_DIMENSIONS = " UNION ALL ".join(
    f"""SELECT '{dim.name}' AS dimension, {dim.column} AS name, row_number() OVER (ORDER BY min(doc_id)) - 1 AS id
        FROM items WHERE {dim.column} IS NOT NULL GROUP BY {dim.column}"""
    for dim in DIMENSIONS
)

ETL_JSON_TO_STAR = f"WITH items AS ({CURRENT_DOCUMENTS}), members AS ({_NEW_DIMENSIONS}) {_ITEMS_WITH_IDS}"

EXTEND_DIMENSIONS = " UNION ALL ".join(
    f"""SELECT '{dim.name}' AS dimension, name, {dim.key} AS id, false AS is_new FROM {dim.table}
        UNION ALL
        SELECT '{dim.name}', seen,
            (SELECT coalesce(max({dim.key}), -1) FROM {dim.table}) + row_number() OVER (ORDER BY min(record_id)), true
        FROM (SELECT trim({dim.column}, ' ') AS seen, record_id FROM trade_records)
        WHERE seen <> '' AND seen NOT IN (SELECT name FROM {dim.table}) GROUP BY seen"""
    for dim in DIMENSIONS
)

UPSERT_WAREHOUSE = f"""
    WITH items AS ({CLEAN_TRADE_RECORDS}), members AS ({EXTEND_DIMENSIONS}), incoming AS ({_ITEMS_WITH_IDS}),
    existing AS (
        SELECT * REPLACE (sold IS NOT NULL AS sold) FROM product_facts FULL JOIN purchase_facts USING (item_id)
        FULL JOIN (SELECT *, true AS sold FROM sale_facts) USING (item_id)
    )
    SELECT *, CASE WHEN item_id IN (SELECT item_id FROM existing) THEN 'updated' ELSE 'inserted' END AS action
    FROM incoming
    UNION ALL SELECT *, 'kept' FROM existing ANTI JOIN incoming USING (item_id)
"""

_WHOLE_DIMENSIONS = " UNION ALL ".join(
    f"SELECT '{dim.table}', count(*), count(*) FROM {dim.table}" for dim in DIMENSIONS
)

LOAD_WAREHOUSE = f"""
    WITH products AS (
        SELECT item_id FROM product_facts
        WHERE (type_id IS NULL OR type_id IN (SELECT type_id FROM fruit_types))
            AND (brand_id IS NULL OR brand_id IN (SELECT brand_id FROM fruit_brands))
    ),
    counts (table_name, n_read, n_loaded) AS (
        SELECT 'product_facts', count(*), count(*) FILTER (item_id IN (FROM products)) FROM product_facts
        UNION ALL SELECT 'purchase_facts', count(*), count(*) FILTER (item_id IN (FROM products)
            AND (supplier_id IS NULL OR supplier_id IN (SELECT supplier_id FROM fruit_suppliers))) FROM purchase_facts
        UNION ALL SELECT 'sale_facts', count(*), count(*) FILTER (item_id IN (FROM products)
            AND (store_id IS NULL OR store_id IN (SELECT store_id FROM fruit_stores))) FROM sale_facts
        UNION ALL {_WHOLE_DIMENSIONS}
    )
    SELECT *, n_read - n_loaded AS n_rejected FROM counts
"""
