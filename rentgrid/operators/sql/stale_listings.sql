-- Listings shown more than 60 days after their last modification.
-- depends: dim_listing, enriched
WITH last AS (SELECT listing_id, max(loaded_at) AS last_loaded_at FROM enriched GROUP BY listing_id),
rows AS (
    SELECT d.listing_id, d.listing_name, d.modified_date, l.last_loaded_at,
           CAST(CAST(l.last_loaded_at AS DATE) - CAST(d.modified_date AS DATE) AS INTEGER) AS days_stale
    FROM dim_listing d JOIN last l ON l.listing_id = d.listing_id
)
SELECT * FROM rows WHERE days_stale > 60
