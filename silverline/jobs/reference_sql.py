"""DuckDB SQL that states what several jobs return, used to test them.

Each constant is named for what it computes and runs over the input tables
registered as views under their own names (``order_rows``, ``product_rows``,
``product_dim_state``, ...).  ``BY_JOB`` maps job names to their SQL.
"""

# Bronze orders with blank ids NULL, the standardised status and the strictly
# parsed order time, ranked per order id in arrival order, then labelled with
# the first failing rule.
VALIDATED_ORDERS_CTE = r"""
WITH std AS (
  SELECT
    CASE WHEN trim(order_id, ' ') = '' THEN NULL ELSE order_id END AS order_id,
    CASE WHEN trim(customer_id, ' ') = '' THEN NULL ELSE customer_id END AS customer_id,
    CASE WHEN trim(product_id, ' ') = '' THEN NULL ELSE product_id END AS product_id,
    order_date, quantity, unit_price, order_status, source_file_name,
    ingestion_timestamp, pipeline_run_id, load_date,
    lower(trim(order_status, ' ')) AS order_status_std,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS order_timestamp
  FROM order_rows
), ranked AS (
  SELECT *, CAST(row_number() OVER (
      PARTITION BY order_id
      ORDER BY load_date NULLS FIRST, source_file_name NULLS FIRST,
               ingestion_timestamp NULLS FIRST, customer_id NULLS FIRST,
               product_id NULLS FIRST, order_date NULLS FIRST, quantity NULLS FIRST,
               unit_price NULLS FIRST, order_status NULLS FIRST) AS INTEGER) AS dup_rank
  FROM std
), validated AS (
  SELECT *, CASE
      WHEN order_id IS NULL THEN 'NULL_ORDER_ID'
      WHEN customer_id IS NULL THEN 'NULL_CUSTOMER_ID'
      WHEN product_id IS NULL THEN 'NULL_PRODUCT_ID'
      WHEN order_timestamp IS NULL THEN 'INVALID_ORDER_DATE'
      WHEN quantity IS NULL THEN 'NULL_QUANTITY'
      WHEN quantity <= 0 THEN 'INVALID_QUANTITY'
      WHEN unit_price IS NULL THEN 'NULL_UNIT_PRICE'
      WHEN unit_price <= 0 THEN 'INVALID_UNIT_PRICE'
      WHEN order_status_std NOT IN ('completed', 'pending', 'cancelled') THEN 'INVALID_ORDER_STATUS'
      WHEN dup_rank > 1 THEN 'DUPLICATE_ORDER_ID'
    END AS rejection_reason
  FROM ranked
)"""

# Valid products, one per id (earliest arrival), and the enriched, curated
# and guarded orders built on the validated orders above.
CURATED_ORDERS_CTE = VALIDATED_ORDERS_CTE + r""", products AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY product_id
        ORDER BY load_date NULLS FIRST, source_file_name NULLS FIRST,
                 ingestion_timestamp NULLS FIRST, product_name NULLS FIRST,
                 category NULLS FIRST, brand NULLS FIRST) AS pos
    FROM (
      SELECT
        CASE WHEN trim(product_id, ' ') = '' THEN NULL ELSE product_id END AS product_id,
        CASE WHEN trim(product_name, ' ') = '' THEN NULL ELSE product_name END AS product_name,
        CASE WHEN trim(category, ' ') = '' THEN NULL ELSE category END AS category,
        CASE WHEN trim(brand, ' ') = '' THEN NULL ELSE brand END AS brand,
        source_file_name, ingestion_timestamp, load_date
      FROM product_rows)
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL
      AND category IS NOT NULL AND brand IS NOT NULL)
  WHERE pos = 1
), curated AS (
  SELECT v.order_id, v.customer_id, v.product_id,
         coalesce(p.product_name, 'UNKNOWN') AS product_name,
         coalesce(p.category, 'UNKNOWN') AS category,
         coalesce(p.brand, 'UNKNOWN') AS brand,
         v.order_timestamp, CAST(v.order_timestamp AS DATE) AS order_date,
         CAST(v.quantity AS INTEGER) AS quantity, v.unit_price,
         CAST(v.quantity AS DOUBLE) * v.unit_price AS order_amount,
         v.order_status_std AS order_status, v.load_date
  FROM validated v LEFT JOIN products p ON v.product_id = p.product_id
  WHERE v.rejection_reason IS NULL
), base AS (
  SELECT * FROM curated
  WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND quantity IS NOT NULL
    AND unit_price IS NOT NULL AND order_amount IS NOT NULL
)"""

VALIDATE_ORDERS_SQL = VALIDATED_ORDERS_CTE + "\nSELECT * FROM validated"

VALID_ORDERS_SQL = VALIDATED_ORDERS_CTE + (
    "\nSELECT * EXCLUDE (rejection_reason) FROM validated WHERE rejection_reason IS NULL")

RANK_DUPLICATES_SQL = VALIDATED_ORDERS_CTE + r"""
SELECT order_id, customer_id, product_id, order_date, quantity, unit_price, order_status,
       source_file_name, ingestion_timestamp, pipeline_run_id, load_date, dup_rank
FROM ranked"""

AUDIT_COUNTS_SQL = VALIDATED_ORDERS_CTE + r"""
SELECT CAST(count(*) AS BIGINT) AS raw_orders_count,
       CAST(count(*) FILTER (WHERE rejection_reason IS NULL) AS BIGINT) AS valid_orders_count,
       CAST(count(*) FILTER (WHERE rejection_reason IS NOT NULL) AS BIGINT) AS rejected_orders_count,
       CAST(count(*) FILTER (WHERE rejection_reason = 'DUPLICATE_ORDER_ID') AS BIGINT)
         AS duplicate_orders_count
FROM validated"""

REJECTION_HISTOGRAM_SQL = VALIDATED_ORDERS_CTE + r"""
SELECT rejection_reason, CAST(count(*) AS BIGINT) AS rejected
FROM validated WHERE rejection_reason IS NOT NULL GROUP BY rejection_reason"""

# Per bronze run: counts, half-up score and the most frequent reason
# (alphabetically first on ties, NONE when nothing was rejected).
AUDIT_BY_SOURCE_RUN_SQL = VALIDATED_ORDERS_CTE + r""", counts AS (
  SELECT pipeline_run_id,
         CAST(count(*) AS BIGINT) AS raw_orders_count,
         CAST(count(*) FILTER (WHERE rejection_reason IS NULL) AS BIGINT) AS valid_orders_count,
         CAST(count(*) FILTER (WHERE rejection_reason IS NOT NULL) AS BIGINT) AS rejected_orders_count,
         CAST(count(*) FILTER (WHERE rejection_reason = 'DUPLICATE_ORDER_ID') AS BIGINT)
           AS duplicate_orders_count
  FROM validated GROUP BY pipeline_run_id
), reasons AS (
  SELECT pipeline_run_id, rejection_reason,
         row_number() OVER (PARTITION BY pipeline_run_id
                            ORDER BY count(*) DESC, rejection_reason) AS pos
  FROM validated WHERE rejection_reason IS NOT NULL
  GROUP BY pipeline_run_id, rejection_reason
)
SELECT c.pipeline_run_id, raw_orders_count, valid_orders_count, rejected_orders_count,
       duplicate_orders_count,
       CASE WHEN raw_orders_count = 0 THEN 0.0
            ELSE ((20000 * valid_orders_count + raw_orders_count) // (2 * raw_orders_count)) / 100.0
       END AS dq_score,
       coalesce(r.rejection_reason, 'NONE') AS top_rejection_reason
FROM counts c LEFT JOIN reasons r ON c.pipeline_run_id = r.pipeline_run_id AND r.pos = 1"""

AUDIT_BY_LOAD_DATE_SQL = AUDIT_BY_SOURCE_RUN_SQL.replace(
    "pipeline_run_id", "load_date").replace(
    "c.load_date = r.load_date", "c.load_date IS NOT DISTINCT FROM r.load_date")

REJECTIONS_BY_FILE_SQL = VALIDATED_ORDERS_CTE + r"""
SELECT source_file_name, rejection_reason, CAST(rejected AS BIGINT) AS rejected,
       rejected / CAST(file_rows AS DOUBLE) AS share
FROM (
  SELECT source_file_name, rejection_reason, count(*) AS rejected,
         sum(count(*)) OVER (PARTITION BY source_file_name) AS file_rows
  FROM validated GROUP BY source_file_name, rejection_reason)
WHERE rejection_reason IS NOT NULL"""

KEEP_FIRST_PRODUCTS_SQL = CURATED_ORDERS_CTE + (
    "\nSELECT product_id, product_name, category, brand FROM products")

ENRICH_ORDERS_SQL = CURATED_ORDERS_CTE + (
    "\nSELECT order_id, product_id, product_name, category, brand FROM curated")

GOLD_BASE_SQL = CURATED_ORDERS_CTE + r"""
SELECT order_id, customer_id, product_id, product_name, category, brand, order_timestamp,
       order_date, quantity, unit_price, order_amount, order_status, load_date,
       'run_20260201_000000_000000' AS pipeline_run_id
FROM base"""

FACT_SALES_SQL = CURATED_ORDERS_CTE + r"""
SELECT order_id, customer_id, product_id, order_date, quantity, unit_price, order_amount
FROM base"""

DAILY_PRODUCT_SALES_SQL = CURATED_ORDERS_CTE + r"""
SELECT order_date, product_id, product_name, category,
       CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       round(sum(order_amount), 2) AS total_sales,
       'run_20260201_000000_000000' AS pipeline_run_id
FROM base GROUP BY order_date, product_id, product_name, category"""

CATEGORY_SALES_SQL = CURATED_ORDERS_CTE + r"""
SELECT order_date, category,
       CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       round(sum(order_amount), 2) AS total_sales,
       'run_20260201_000000_000000' AS pipeline_run_id
FROM base GROUP BY order_date, category"""

DAILY_SALES_SQL = CURATED_ORDERS_CTE + r"""
SELECT order_date,
       CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       round(sum(order_amount), 2) AS total_sales
FROM base GROUP BY order_date"""

DIM_DATE_SQL = CURATED_ORDERS_CTE + r"""
SELECT DISTINCT order_date, CAST(year(order_date) AS INTEGER) AS year,
       CAST(month(order_date) AS INTEGER) AS month,
       CAST(quarter(order_date) AS INTEGER) AS quarter
FROM base"""

DISTINCT_PRODUCTS_SQL = CURATED_ORDERS_CTE + (
    "\nSELECT DISTINCT product_id, product_name, category, brand FROM base")

UNMATCHED_PRODUCTS_SQL = CURATED_ORDERS_CTE + r"""
SELECT v.product_id, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(v.quantity) AS BIGINT) AS quantity,
       min(CAST(v.order_timestamp AS DATE)) AS first_order_date,
       max(CAST(v.order_timestamp AS DATE)) AS last_order_date
FROM validated v
WHERE v.rejection_reason IS NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = v.product_id)
GROUP BY v.product_id"""

DUPLICATE_KEYS_SQL = r"""
SELECT order_id, CAST(count(*) AS BIGINT) AS copies
FROM order_rows GROUP BY order_id HAVING count(*) > 1"""

# Incoming products (latest copy per id) against current, deduplicated
# dimension rows whose attributes differ NULL-safe.
DETECT_PRODUCT_CHANGES_SQL = r"""
WITH clean AS (
  SELECT * FROM (
    SELECT
      CASE WHEN trim(product_id, ' ') = '' THEN NULL ELSE product_id END AS product_id,
      CASE WHEN trim(product_name, ' ') = '' THEN NULL ELSE product_name END AS product_name,
      CASE WHEN trim(category, ' ') = '' THEN NULL ELSE category END AS category,
      CASE WHEN trim(brand, ' ') = '' THEN NULL ELSE brand END AS brand,
      source_file_name, ingestion_timestamp, load_date
    FROM product_rows)
  WHERE product_id IS NOT NULL AND product_name IS NOT NULL
    AND category IS NOT NULL AND brand IS NOT NULL
), incoming AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY product_id
        ORDER BY load_date DESC NULLS LAST, source_file_name DESC NULLS LAST,
                 ingestion_timestamp DESC NULLS LAST, product_name NULLS FIRST,
                 category NULLS FIRST, brand NULLS FIRST) AS pos
    FROM clean)
  WHERE pos = 1
), state AS (
  SELECT DISTINCT product_id, product_name, category, brand, effective_date,
         CAST(end_date AS DATE) AS end_date, is_current
  FROM product_dim_state
)
SELECT i.product_id, i.product_name AS new_product_name, i.category AS new_category,
       i.brand AS new_brand, s.product_name AS old_product_name, s.category AS old_category,
       s.brand AS old_brand, s.effective_date AS old_effective_date
FROM incoming i JOIN state s ON i.product_id = s.product_id AND s.is_current
WHERE i.product_name IS DISTINCT FROM s.product_name
   OR i.category IS DISTINCT FROM s.category
   OR i.brand IS DISTINCT FROM s.brand"""

CHANGED_KEYS_SQL = ("SELECT DISTINCT product_id FROM (" + DETECT_PRODUCT_CHANGES_SQL + ")")

BY_JOB = {
    "validate_orders": VALIDATE_ORDERS_SQL,
    "valid_orders": VALID_ORDERS_SQL,
    "rank_duplicates": RANK_DUPLICATES_SQL,
    "audit_counts": AUDIT_COUNTS_SQL,
    "rejection_histogram": REJECTION_HISTOGRAM_SQL,
    "audit_by_source_run": AUDIT_BY_SOURCE_RUN_SQL,
    "audit_by_load_date": AUDIT_BY_LOAD_DATE_SQL,
    "rejections_by_file": REJECTIONS_BY_FILE_SQL,
    "keep_first_products": KEEP_FIRST_PRODUCTS_SQL,
    "enrich_orders": ENRICH_ORDERS_SQL,
    "gold_base": GOLD_BASE_SQL,
    "fact_sales": FACT_SALES_SQL,
    "daily_product_sales": DAILY_PRODUCT_SALES_SQL,
    "category_sales": CATEGORY_SALES_SQL,
    "daily_sales": DAILY_SALES_SQL,
    "dim_date": DIM_DATE_SQL,
    "distinct_products": DISTINCT_PRODUCTS_SQL,
    "unmatched_products": UNMATCHED_PRODUCTS_SQL,
    "duplicate_keys": DUPLICATE_KEYS_SQL,
    "detect_product_changes": DETECT_PRODUCT_CHANGES_SQL,
    "changed_keys": CHANGED_KEYS_SQL,
}
