-- Per load date: active, new and disappeared listings.
-- depends: staged
WITH seen AS (
    SELECT DISTINCT listing_id, CAST(loaded_at AS DATE) AS load_date FROM staged WHERE loaded_at IS NOT NULL
), life AS (
    SELECT listing_id, min(load_date) AS first_date, max(load_date) AS last_date FROM seen GROUP BY listing_id
), dates AS (
    SELECT load_date, count(*) AS active_listings,
           lag(load_date) OVER (ORDER BY load_date) AS prev_date
    FROM seen GROUP BY load_date
)
SELECT d.load_date, d.active_listings,
       (SELECT count(*) FROM life WHERE first_date = d.load_date) AS new_listings,
       (SELECT count(*) FROM life WHERE last_date = d.prev_date) AS gone_listings
FROM dates d
ORDER BY d.load_date
