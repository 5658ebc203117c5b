-- Per weekly run: crawls and page rows stored, extract rows and listings, raw rows.
-- depends:
SELECT r.run_id, r.search_area, r.status, r.loaded_at,
       coalesce(p.crawls, 0) AS crawls, coalesce(p.page_rows, 0) AS page_rows,
       coalesce(e.extract_rows, 0) AS extract_rows, coalesce(e.extract_listings, 0) AS extract_listings,
       coalesce(w.raw_rows, 0) AS raw_rows
FROM crawl_runs r
LEFT JOIN (SELECT run_id, count(DISTINCT crawl_id) AS crawls, count(*) AS page_rows FROM listing_pages GROUP BY run_id) p
    ON p.run_id = r.run_id
LEFT JOIN (SELECT run_id, count(*) AS extract_rows, count(DISTINCT listing_id) AS extract_listings
           FROM listing_extract GROUP BY run_id) e ON e.run_id = r.run_id
LEFT JOIN (SELECT loaded_at, count(*) AS raw_rows FROM raw_listings WHERE loaded_at IS NOT NULL GROUP BY loaded_at) w
    ON w.loaded_at = r.loaded_at
