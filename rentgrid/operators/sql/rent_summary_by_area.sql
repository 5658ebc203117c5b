-- Rents per search area and load date; the area comes from the run with the row's load time.
-- depends: enriched
WITH areas AS (SELECT loaded_at, arg_min(search_area, run_id) AS search_area FROM crawl_runs WHERE loaded_at IS NOT NULL GROUP BY loaded_at)
SELECT coalesce(a.search_area, 'unknown') AS search_area, e.full_date,
       count(*) AS listing_count, count(DISTINCT e.listing_id) AS distinct_listings,
       avg(e.rent_representative) AS avg_rent, min(e.rent_representative) AS min_rent,
       max(e.rent_representative) AS max_rent, avg(e.rent_per_sqft) AS avg_rent_per_sqft
FROM enriched e LEFT JOIN areas a ON a.loaded_at = e.loaded_at
GROUP BY coalesce(a.search_area, 'unknown'), e.full_date
