-- Listing dimension: latest staged row per listing id, keyed in id order.
-- Rows tying on the load time are broken by the greatest remaining values.
-- depends: staged
WITH ranked AS (
    SELECT listing_id, listing_name, created_date, modified_date, verified,
           row_number() OVER (PARTITION BY listing_id ORDER BY loaded_at DESC NULLS LAST,
               listing_name DESC NULLS LAST, created_date DESC NULLS LAST,
               modified_date DESC NULLS LAST, verified DESC NULLS LAST) AS rn
    FROM staged
)
SELECT row_number() OVER (ORDER BY listing_id) AS listing_key,
       listing_name, listing_id, created_date, modified_date, verified
FROM ranked WHERE rn = 1
