-- Per used crawl page: reported total, rows returned, paging state, new and running unique ids.
-- depends:
WITH p AS (
    SELECT page_id, crawl_id, batch_num, body FROM listing_pages
    WHERE json_valid(body) AND json_type(body, '$.data.rentalListings.edges') = 'ARRAY'
), chosen AS (
    SELECT crawl_id, batch_num, min(page_id) AS page_id FROM p GROUP BY crawl_id, batch_num
), used AS (
    SELECT p.* FROM p JOIN chosen c ON c.page_id = p.page_id
), ids AS (
    SELECT DISTINCT crawl_id, batch_num, id FROM (
        SELECT crawl_id, batch_num,
               json_extract_string(body, '$.data.rentalListings.edges[' || i || '].node.id') AS id
        FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.data.rentalListings.edges') AS BIGINT))) AS i FROM used)
    ) WHERE id IS NOT NULL
), first_seen AS (
    SELECT crawl_id, id, min(batch_num) AS batch_num FROM ids GROUP BY crawl_id, id
), new AS (
    SELECT crawl_id, batch_num, count(*) AS n FROM first_seen GROUP BY crawl_id, batch_num
)
SELECT u.crawl_id, u.batch_num, u.page_id,
       CASE WHEN json_type(u.body, '$.data.rentalListings.meta.totalCount') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
            THEN CAST(json_extract(u.body, '$.data.rentalListings.meta.totalCount') AS BIGINT) END AS total_count,
       CAST(json_array_length(u.body, '$.data.rentalListings.edges') AS INTEGER) AS rows_returned,
       CASE WHEN json_type(u.body, '$.data.rentalListings.pageInfo.hasNextPage') = 'BOOLEAN'
            THEN CAST(json_extract(u.body, '$.data.rentalListings.pageInfo.hasNextPage') AS BOOLEAN) END AS has_next_page,
       json_extract_string(u.body, '$.data.rentalListings.pageInfo.endCursor') AS end_cursor,
       CAST(coalesce(n.n, 0) AS BIGINT) AS new_unique,
       CAST(sum(coalesce(n.n, 0)) OVER (PARTITION BY u.crawl_id ORDER BY u.batch_num) AS BIGINT) AS running_unique
FROM used u LEFT JOIN new n ON n.crawl_id = u.crawl_id AND n.batch_num = u.batch_num
