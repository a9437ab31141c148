"""DuckDB reference queries for the catalog jobs that do not use random sampling."""

_IS_PHOTO = "(lower(path) LIKE '%.png' OR lower(path) LIKE '%.jpg' OR lower(path) LIKE '%.jpeg')"
_PLACE = """
    string_split(path, '/') AS parts, parts[list_position(parts, 'archive') + 1:] AS below,
    coalesce(below[1], 'desconocido') AS class_name, coalesce(len(below) > 1, false) AS filed
"""
_FILES = f"SELECT *, {_PLACE} FROM photo_files"
_PHOTOS = f"FROM ({_FILES}) WHERE {_IS_PHOTO}"

BUILD_PHOTO_MANIFEST = f"""
    SELECT path, class_name, (dense_rank() OVER (ORDER BY class_name) - 1)::INT AS label FROM ({_PHOTOS})
"""

CLASS_COUNTS = f"""
    SELECT class_name, count(*) AS n_photos, count(*) / sum(count(*)) OVER () AS share,
        row_number() OVER (ORDER BY count(*) DESC, class_name)::INT AS place
    FROM ({_PHOTOS}) GROUP BY class_name
"""

CLASS_HIERARCHY = f"""
    SELECT path, class_name, CASE WHEN nested THEN below[2] ELSE class_name END AS subclass, parts[-1] AS file_name
    FROM (SELECT *, bool_or(len(below) > 2) OVER (PARTITION BY class_name) AS nested FROM ({_FILES}) WHERE filed)
    WHERE {_IS_PHOTO} AND (NOT nested OR len(below) = 3 AND NOT regexp_matches(below[2], '[tT]otal'))
"""

SELECT_EXEMPLARS = f"""
    SELECT path, class_name, subclass,
        CASE WHEN class_name = 'Cardela' THEN 'list' WHEN subclass IN ('Lote B', 'Marvela', 'Pelusco') THEN 'last'
             ELSE 'first' END AS chosen_by
    FROM ({CLASS_HIERARCHY}) WINDOW folder AS (PARTITION BY class_name, subclass)
    QUALIFY CASE chosen_by
        WHEN 'list' THEN regexp_full_match(file_name, 'Cardela ([2-9]|10|11)[.]png')
        WHEN 'last' THEN row_number() OVER (folder ORDER BY file_name DESC, path DESC) <= 10
        ELSE row_number() OVER (folder ORDER BY file_name, path) <= 10 END
"""

DUPLICATE_PHOTOS = f"""
    SELECT path, min(path) OVER copies AS survivor, count(*) OVER copies AS n_copies,
        (count(DISTINCT CASE WHEN filed THEN class_name END) OVER copies)::INT AS n_classes
    FROM ({_PHOTOS}) WHERE octet_length(content) > 0 WINDOW copies AS (PARTITION BY content) QUALIFY n_copies > 1
"""

PHOTO_RECORD_RECONCILIATION = f"""
    SELECT class_name, count(is_stored) AS n_stored, count(is_named) AS n_named,
        count(*) FILTER (is_named IS NULL) AS n_surplus, count(*) FILTER (is_stored IS NULL) AS n_missing
    FROM (
        SELECT *, {_PLACE} FROM (SELECT path, true AS is_stored FROM photo_files)
        FULL JOIN (SELECT DISTINCT photo_path AS path, true AS is_named FROM trade_records) USING (path)
    ) WHERE {_IS_PHOTO} GROUP BY ALL
"""
