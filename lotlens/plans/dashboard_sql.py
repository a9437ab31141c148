"""DuckDB SQL reference queries for the dashboard jobs."""

_NAMED_FACTS = """
    products AS (
        SELECT item_id, weight, t.name AS fruit_type, b.name AS brand FROM product_facts
        LEFT JOIN fruit_types AS t USING (type_id) LEFT JOIN fruit_brands AS b USING (brand_id)
    ),
    purchases AS (
        SELECT item_id, purchase_date, cost, name AS supplier
        FROM purchase_facts LEFT JOIN fruit_suppliers USING (supplier_id)
    ),
    sales AS (SELECT item_id, sale_date, price, name AS store FROM sale_facts LEFT JOIN fruit_stores USING (store_id)),
    sold AS (FROM sales LEFT JOIN products USING (item_id) LEFT JOIN purchases USING (item_id))
"""
_GRAMS = "coalesce(sum(weight) FILTER (isfinite(weight)), 0)"
_COST = "coalesce(sum(cost), 0)::DECIMAL(28, 2)"
_REVENUE = "coalesce(sum(price), 0)::DECIMAL(28, 2)"
_MARGIN = "coalesce(sum(price - cost), 0)::DECIMAL(28, 2)"
_SALES_BY_GRAIN = """
    SELECT *, unnest(['sale', 'day', 'type', 'brand', 'supplier', 'store']) AS grain,
        unnest([item_id, sale_date::VARCHAR, fruit_type, brand, supplier, store]) AS member
    FROM sold
"""

STAR_VIEW = f"""
    WITH {_NAMED_FACTS}
    SELECT item_id, fruit_type, brand, supplier, store, weight, purchase_date, cost, sale_date, price,
        sales.item_id IS NOT NULL AS sold
    FROM products LEFT JOIN purchases USING (item_id) LEFT JOIN sales USING (item_id)
"""

BEST_SELLING_TYPE = f"""
    WITH {_NAMED_FACTS},
    totals AS (
        SELECT fruit_type, [count(*)::DOUBLE, {_GRAMS}, {_REVENUE}::DOUBLE] AS totals
        FROM sold WHERE fruit_type IS NOT NULL GROUP BY fruit_type
    )
    FROM (SELECT unnest(['units', 'grams', 'revenue']) AS measure, fruit_type, unnest(totals) AS total FROM totals)
    QUALIFY row_number() OVER (PARTITION BY measure ORDER BY total DESC, fruit_type) = 1
"""

TOP_SALES = f"""
    WITH {_NAMED_FACTS}
    SELECT grain, row_number() OVER (PARTITION BY grain ORDER BY revenue DESC, member)::INT AS place, member, revenue
    FROM (
        SELECT grain, member, {_REVENUE} AS revenue FROM ({_SALES_BY_GRAIN})
        WHERE price IS NOT NULL AND member IS NOT NULL GROUP BY ALL
    ) QUALIFY place <= 3
"""

SALES_BETWEEN = f"""
    WITH {_NAMED_FACTS}
    SELECT item_id, sale_date, price, store, fruit_type FROM sold
    WHERE sale_date BETWEEN DATE '2024-03-15' AND DATE '2024-04-15'
"""

KPI_SUMMARY = f"""
    SELECT (SELECT count(*) FROM product_facts) AS n_products, (SELECT count(*) FROM purchase_facts) AS n_purchases,
        (SELECT count(*) FROM sale_facts) AS n_sales,
        (SELECT count(*) FROM purchase_facts ANTI JOIN sale_facts USING (item_id)) AS n_unsold,
        (SELECT {_GRAMS} / 1000 FROM product_facts) AS kilos, (SELECT {_COST} FROM purchase_facts) AS cost,
        (SELECT {_REVENUE} FROM sale_facts) AS revenue,
        (SELECT {_MARGIN} FROM sale_facts JOIN purchase_facts USING (item_id)) AS margin
"""

KPI_ROLLUP = f"""
    WITH {_NAMED_FACTS}
    SELECT (3 - grouping(sale_month) - grouping(fruit_type) - grouping(store))::INT AS depth,
        sale_month, fruit_type, store, count(*) AS units, {_REVENUE} AS revenue, {_MARGIN} AS margin
    FROM (SELECT *, strftime(sale_date, '%Y-%m') AS sale_month FROM sold)
    GROUP BY ROLLUP (sale_month, fruit_type, store) HAVING count(*) > 0
"""

DAILY_PURCHASES_AND_SALES = f"""
    WITH {_NAMED_FACTS},
    moves AS (
        SELECT item_id, purchase_date AS trade_date, cost, true AS bought FROM purchases
        UNION ALL BY NAME SELECT item_id, sale_date AS trade_date, price, false AS bought FROM sales
    ),
    days AS (
        SELECT fruit_type, trade_date, count(*) FILTER (bought) AS n_bought, count(*) FILTER (NOT bought) AS n_sold,
            {_COST} AS cost, {_REVENUE} AS revenue
        FROM moves LEFT JOIN products USING (item_id) WHERE trade_date IS NOT NULL GROUP BY ALL
    )
    SELECT *, sum(n_bought - n_sold) OVER (PARTITION BY fruit_type ORDER BY trade_date)::BIGINT AS stock FROM days
"""

REFRESH_DASHBOARD = f"""
    WITH {_NAMED_FACTS}
    SELECT grain AS breakdown, member, count(*) AS units, {_GRAMS} / 1000 AS kilos,
        {_COST} AS cost, {_REVENUE} AS revenue, {_MARGIN} AS margin
    FROM ({_SALES_BY_GRAIN}) WHERE grain <> 'sale' GROUP BY ALL
"""
