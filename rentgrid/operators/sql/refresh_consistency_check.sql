-- Row counts across layers after a refresh and whether they agree.
-- depends: staged, fact_wide, fact_quarantine, rent_summary
WITH c AS (
    SELECT (SELECT count(*) FROM staged) AS staging_rows,
           (SELECT count(*) FROM fact_wide) AS fact_rows,
           (SELECT count(*) FROM fact_quarantine) AS quarantined_rows,
           (SELECT count(*) FROM fact_wide) AS enriched_rows,
           (SELECT CAST(coalesce(sum(listing_count), 0) AS BIGINT) FROM rent_summary) AS summary_listings
)
SELECT *, fact_rows = enriched_rows AND enriched_rows = summary_listings
          AND staging_rows = fact_rows + quarantined_rows AS consistent
FROM c
