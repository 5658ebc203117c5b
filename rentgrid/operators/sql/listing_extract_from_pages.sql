-- The flat extract from stored pages: first occurrence per crawl and listing id,
-- complete crawls only; a range element that is not a JSON number reads as NULL.
-- depends:
WITH p AS (
    SELECT page_id, crawl_id, run_id, batch_num, body FROM listing_pages
    WHERE json_valid(body) AND json_type(body, '$.data.rentalListings.edges') = 'ARRAY'
), chosen AS (
    SELECT crawl_id, batch_num, min(page_id) AS page_id FROM p GROUP BY crawl_id, batch_num
), complete AS (
    SELECT crawl_id FROM chosen GROUP BY crawl_id
    HAVING max(batch_num) >= 1 AND count(*) FILTER (WHERE batch_num >= 1) = max(batch_num)
), used AS (
    SELECT p.* FROM p JOIN chosen c ON c.page_id = p.page_id
    WHERE p.crawl_id IN (SELECT crawl_id FROM complete)
), edges AS (
    SELECT crawl_id, run_id, batch_num, edge_pos,
           json_extract(body, '$.data.rentalListings.edges[' || edge_pos || '].node') AS node
    FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.data.rentalListings.edges') AS BIGINT))) AS edge_pos
          FROM used)
), firsts AS (
    SELECT *, json_extract_string(node, '$.id') AS listing_id,
           row_number() OVER (PARTITION BY crawl_id, json_extract_string(node, '$.id') ORDER BY batch_num, edge_pos) AS rn
    FROM edges
    WHERE json_extract_string(node, '$.id') IS NOT NULL
)
SELECT crawl_id, run_id, listing_id,
       json_extract_string(node, '$.name') AS name,
       json_extract_string(node, '$.address.street') AS street,
       json_extract_string(node, '$.address.postalCode') AS postal_code,
       CASE WHEN json_type(node, '$.location[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(node, '$.location[0]') AS DOUBLE) END AS longitude,
       CASE WHEN json_type(node, '$.location[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(node, '$.location[1]') AS DOUBLE) END AS latitude,
       CASE WHEN json_type(node, '$.rentRange[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(node, '$.rentRange[0]') AS DOUBLE) END AS rent_min,
       CASE WHEN json_type(node, '$.rentRange[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(node, '$.rentRange[1]') AS DOUBLE) END AS rent_max,
       CASE WHEN json_type(node, '$.bedsRange[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(node, '$.bedsRange[0]') AS DOUBLE) END AS beds_min,
       CASE WHEN json_type(node, '$.bedsRange[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(node, '$.bedsRange[1]') AS DOUBLE) END AS beds_max,
       CASE WHEN json_type(node, '$.bathsRange[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(node, '$.bathsRange[0]') AS DOUBLE) END AS bath_min,
       CASE WHEN json_type(node, '$.bathsRange[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(node, '$.bathsRange[1]') AS DOUBLE) END AS bath_max,
       CASE WHEN json_type(node, '$.sizeRange[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(node, '$.sizeRange[0]') AS DOUBLE) END AS size_min,
       CASE WHEN json_type(node, '$.sizeRange[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(node, '$.sizeRange[1]') AS DOUBLE) END AS size_max,
       json_extract_string(node, '$.created') AS created_date,
       json_extract_string(node, '$.modified') AS modified_date,
       json_extract_string(node, '$.highlightStatus') AS highlight_status,
       CASE WHEN json_type(node, '$.imagesCount') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(node, '$.imagesCount') AS INTEGER) END AS images_count,
       json_extract_string(node, '$.type') AS property_type,
       CASE WHEN json_type(node, '$.verified') = 'BOOLEAN' THEN CAST(json_extract(node, '$.verified') AS BOOLEAN) END AS verified
FROM firsts
WHERE rn = 1
