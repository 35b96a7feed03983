-- Listed tickers tagged stock with their listing number, plus index codes tagged index.
SELECT ticker, 'stock' AS type, CAST(listing_no AS BIGINT) AS listing_no FROM listing
UNION ALL
SELECT index_code AS ticker, 'index' AS type, CAST(NULL AS BIGINT) AS listing_no FROM index_list
