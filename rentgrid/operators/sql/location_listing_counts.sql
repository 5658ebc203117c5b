-- Facts, distinct listings and mean rent per location.
-- depends: enriched
SELECT street, postal_code, longitude, latitude, any_value(postal_fsa) AS postal_fsa,
       count(*) AS fact_rows, count(DISTINCT listing_id) AS distinct_listings,
       avg(rent_representative) AS avg_rent, max(loaded_at) AS last_loaded_at
FROM enriched
GROUP BY street, postal_code, longitude, latitude
