-- Daily bars whose ticker is a listing ticker or an index code.
SELECT * FROM daily_bars
WHERE ticker IN (SELECT ticker FROM listing UNION SELECT index_code FROM index_list)
