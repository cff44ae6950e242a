"""DuckDB reference queries for the pre-load validation jobs."""

VALIDATED_RECORDS_CTES = r"""
records AS (SELECT export_file, nullif(COLUMNS(* EXCLUDE export_file), '') FROM raw_purchases),
verdicts AS (
    SELECT *,
           regexp_full_match(t_dat, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(try_cast(t_dat AS DATE)) > 0 AS good_date,
           regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?') IS NOT FALSE AS good_price
    FROM records
),
checked AS (
    SELECT *, CASE
        WHEN good_date IS NOT TRUE THEN 'bad_date'
        WHEN NOT regexp_full_match(customer_id, '[0-9]{1,18}') THEN 'bad_customer'
        WHEN NOT good_price THEN 'bad_price'
        WHEN NOT regexp_full_match(sales_channel_id, '[0-9]{1,9}') THEN 'bad_channel'
    END AS reason
    FROM verdicts
)"""

REJECTED_EXPORT_ROWS = f"""
WITH {VALIDATED_RECORDS_CTES}
SELECT export_file, t_dat, customer_id, article_id, price, sales_channel_id, reason
FROM checked WHERE reason IS NOT NULL
"""

CATEGORY_JOIN_AUDIT = """
WITH sold AS (SELECT article_id, count(*) AS n_lines FROM raw_purchases WHERE article_id <> '' GROUP BY ALL),
counted AS (
    SELECT s.article_id, n_lines, count(a.article_id) AS n_listings,
           count(DISTINCT nullif(product_group_name, '')) AS n_categories
    FROM sold s LEFT JOIN articles a ON s.article_id = a.article_id GROUP BY ALL
)
SELECT article_id,
       CASE WHEN n_listings = 0 THEN 'unknown' WHEN n_listings > 1 THEN 'repeated' ELSE 'no_category' END AS problem,
       n_lines, n_listings, n_categories, if(n_listings > 1, n_lines * (n_listings - 1), 0) AS extra_lines
FROM counted WHERE n_listings <> 1 OR n_categories = 0
"""
