-- Per load: rows with a NULL listing id and rows whose id repeats within the load.
-- depends:
WITH nulls AS (
    SELECT loaded_at, 'listing_id_not_null' AS constraint_name, count(*) AS violating_rows
    FROM raw_listings WHERE listing_id IS NULL GROUP BY loaded_at
), repeats AS (
    SELECT loaded_at, 'listing_id_unique' AS constraint_name, sum(n) AS violating_rows
    FROM (SELECT loaded_at, listing_id, count(*) AS n FROM raw_listings WHERE listing_id IS NOT NULL
          GROUP BY loaded_at, listing_id HAVING count(*) > 1)
    GROUP BY loaded_at
)
SELECT loaded_at, constraint_name, CAST(violating_rows AS BIGINT) AS violating_rows FROM nulls
UNION ALL
SELECT loaded_at, constraint_name, CAST(violating_rows AS BIGINT) FROM repeats
