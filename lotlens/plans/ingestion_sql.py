"""DuckDB SQL reference queries for the ingestion jobs."""

_OBJECTS = """
    SELECT * FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM trade_docs)
    WHERE json_type(doc) = 'OBJECT' AND len(json_keys(doc)) = len(list_distinct(json_keys(doc)))
"""
_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"

JSON_FIELD_CENSUS = f"""
    WITH used AS (SELECT split_part(source_file, '/', 1) AS depot, doc FROM ({_OBJECTS})),
    members AS (
        SELECT depot, member.key AS field,
            CASE WHEN member.type = 'VARCHAR' THEN 'string' WHEN member.type IN {_NUMBER_TYPES} THEN 'number'
                 ELSE lower(member.type) END AS json_type
        FROM used, json_each(doc) AS member
    )
    SELECT depot, field, json_type, count(*) AS n_docs,
        count(*) / (SELECT count(*) FROM used WHERE used.depot = members.depot) AS share
    FROM members GROUP BY depot, field, json_type
"""

INGEST_JSON_SOURCES = f"""
    WITH objects AS ({_OBJECTS}),
    bad AS (
        SELECT doc_id FROM objects, json_each(doc) AS member
        WHERE member.type <> 'NULL' AND CASE
            WHEN member.key IN ('item_id', 'fruit_type', 'brand', 'supplier', 'store') THEN member.type <> 'VARCHAR'
            WHEN member.key = 'weight' THEN member.type NOT IN {_NUMBER_TYPES}
                OR NOT coalesce(isfinite(try_cast(member.value ->> '$' AS DOUBLE)), false)
            WHEN member.key IN ('cost', 'price') THEN member.type NOT IN {_NUMBER_TYPES}
                OR try_cast(member.value ->> '$' AS DECIMAL(18, 2)) IS NULL
            WHEN member.key IN ('purchase_date', 'sale_date') THEN member.type <> 'VARCHAR'
                OR NOT regexp_full_match(member.value ->> '$', '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                OR NOT coalesce(try_cast(member.value ->> '$' AS DATE) >= DATE '0001-01-01', false)
        END
    ),
    typed AS (
        SELECT doc_id,
            nullif(trim(doc ->> 'item_id', ' '), '') AS item_id,
            nullif(trim(doc ->> 'fruit_type', ' '), '') AS fruit_type,
            nullif(trim(doc ->> 'brand', ' '), '') AS brand,
            nullif(trim(doc ->> 'supplier', ' '), '') AS supplier,
            nullif(trim(doc ->> 'store', ' '), '') AS store,
            try_cast(doc ->> 'weight' AS DOUBLE) AS weight,
            try_cast(doc ->> 'purchase_date' AS DATE) AS purchase_date,
            try_cast(doc ->> 'cost' AS DECIMAL(18, 2)) AS cost,
            try_cast(doc ->> 'sale_date' AS DATE) AS sale_date,
            try_cast(doc ->> 'price' AS DECIMAL(18, 2)) AS price
        FROM objects WHERE doc_id NOT IN (FROM bad)
    )
    SELECT doc_id, source_file,
        CASE WHEN doc_id NOT IN (SELECT doc_id FROM objects) THEN 'malformed' WHEN doc_id IN (FROM bad) THEN 'bad_field'
             WHEN item_id IS NULL THEN 'no_id' ELSE 'ok' END AS status,
        accepted.* EXCLUDE (doc_id)
    FROM trade_docs LEFT JOIN (FROM typed WHERE item_id IS NOT NULL) AS accepted USING (doc_id)
"""

CURRENT_DOCUMENTS = f"""
    SELECT item_id, doc_id, fruit_type, brand, supplier, store, abs(weight) AS weight,
        purchase_date, cost, sale_date, price
    FROM ({INGEST_JSON_SOURCES}) JOIN trade_docs USING (doc_id) WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY received_at DESC, doc_id DESC) = 1
"""

CLEAN_TRADE_RECORDS = """
    SELECT trim(r.item_id, ' ') AS item_id, record_id,
        nullif(trim(fruit_type, ' '), '') AS fruit_type, nullif(trim(brand, ' '), '') AS brand,
        nullif(trim(supplier, ' '), '') AS supplier, nullif(trim(store, ' '), '') AS store,
        CASE WHEN isfinite(r.weight) THEN abs(r.weight) END AS weight,
        purchase_date, cost, sale_date, price, photo_path,
        coalesce(isfinite(r.weight) AND r.weight < 0, false) AS sign_fixed
    FROM trade_records AS r WHERE trim(r.item_id, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY trim(r.item_id, ' ') ORDER BY received_at DESC, record_id DESC) = 1
"""

TRAINING_EXTRACT = f"""
    SELECT item_id, photo_path, fruit_type, weight, (dense_rank() OVER (ORDER BY fruit_type) - 1)::INT AS label
    FROM ({CLEAN_TRADE_RECORDS}) WHERE photo_path IS NOT NULL AND fruit_type IS NOT NULL AND weight IS NOT NULL
"""
