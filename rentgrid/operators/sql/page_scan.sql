-- Every edge of every usable stored page, with its position.
-- depends:
WITH usable AS (
    SELECT page_id, crawl_id, run_id, batch_num, json_extract(body, '$.data.rentalListings.edges') AS edges
    FROM listing_pages
    WHERE json_valid(body) AND json_type(body, '$.data.rentalListings.edges') = 'ARRAY'
), pos AS (
    SELECT page_id, crawl_id, run_id, batch_num, edges,
           unnest(range(CAST(json_array_length(edges) AS BIGINT))) AS edge_pos
    FROM usable
)
SELECT page_id, crawl_id, run_id, batch_num, CAST(edge_pos AS INTEGER) AS edge_pos,
       json_extract_string(edges, '$[' || edge_pos || '].node.id') AS listing_id,
       json_extract_string(edges, '$[' || edge_pos || '].node.name') AS name
FROM pos
