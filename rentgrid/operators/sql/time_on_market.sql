-- Share of listings still on offer after so many days, by search area and property group.
-- depends: enriched
WITH areas AS (SELECT loaded_at, arg_min(search_area, run_id) AS search_area FROM crawl_runs WHERE loaded_at IS NOT NULL GROUP BY loaded_at),
rows AS (SELECT coalesce(a.search_area, 'unknown') AS search_area, property_group, listing_id, full_date FROM enriched e LEFT JOIN areas a ON a.loaded_at = e.loaded_at),
dates AS (SELECT DISTINCT search_area, full_date FROM rows),
lives AS (SELECT search_area, property_group, listing_id, min(full_date) AS first_date, max(full_date) AS last_date FROM rows GROUP BY ALL),
ends AS (
    SELECT l.*, (SELECT min(full_date) FROM dates d WHERE d.search_area = l.search_area AND d.full_date > l.last_date) AS gone_at FROM lives l
    WHERE first_date > (SELECT min(full_date) FROM dates d WHERE d.search_area = l.search_area)
), spans AS (SELECT search_area, property_group, gone_at IS NOT NULL AS is_gone, CAST(coalesce(gone_at, last_date) - first_date AS INTEGER) AS days FROM ends),
steps AS (
    SELECT search_area, property_group, days, count(*) AS gone,
           (SELECT count(*) FROM spans o WHERE o.search_area = s.search_area AND o.property_group = s.property_group AND o.days >= s.days) AS at_risk
    FROM spans s WHERE is_gone GROUP BY ALL
)
SELECT search_area, property_group, days, at_risk, gone,
       (SELECT product(1 - o.gone / o.at_risk) FROM steps o WHERE o.search_area = s.search_area AND o.property_group = s.property_group AND o.days <= s.days) AS share_remaining
FROM steps s
