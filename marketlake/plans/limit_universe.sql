-- The first 50 listing rows by listing number.
SELECT CAST(listing_no AS BIGINT) AS listing_no, ticker FROM listing ORDER BY listing_no LIMIT 50
