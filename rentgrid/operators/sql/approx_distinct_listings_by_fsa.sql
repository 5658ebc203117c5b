-- Fact rows and distinct listings per FSA, counted exactly (the job's estimate is
-- exact for groups under 2,000 listings and within 5% above).
-- depends: enriched
SELECT postal_fsa, count(*) AS fact_rows, count(DISTINCT listing_id) AS approx_listings
FROM enriched
GROUP BY postal_fsa
