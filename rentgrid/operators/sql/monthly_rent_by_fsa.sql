-- Rent trend per calendar month and FSA.
-- depends: enriched
SELECT year, month, postal_fsa, count(*) AS fact_rows, count(DISTINCT listing_id) AS distinct_listings,
       avg(rent_representative) AS avg_rent, avg(rent_per_sqft) AS avg_rent_per_sqft
FROM enriched
GROUP BY year, month, postal_fsa
