-- Each property group's share of listings in its FSA on each load date.
-- depends: rent_summary
SELECT full_date, postal_fsa, property_group, listing_count,
       sum(listing_count) OVER (PARTITION BY full_date, postal_fsa) AS fsa_total,
       listing_count / sum(listing_count) OVER (PARTITION BY full_date, postal_fsa) AS share
FROM rent_summary
