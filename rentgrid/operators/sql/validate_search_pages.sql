-- Stored page rows that cannot be used: not JSON, or no listing edges array.
-- depends:
SELECT page_id, crawl_id, batch_num, http_status,
       CASE WHEN NOT json_valid(body) THEN 'invalid_json' ELSE 'no_listings' END AS problem
FROM listing_pages
WHERE NOT json_valid(body)
   OR coalesce(json_type(body, '$.data.rentalListings.edges'), 'NULL') <> 'ARRAY'
