-- Staging rows loaded more than once.
SELECT *, count(*) AS copies FROM auction_list_staging GROUP BY ALL HAVING count(*) >= 2
