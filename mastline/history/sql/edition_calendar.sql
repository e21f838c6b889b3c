-- Each edition with its neighbours and its number.
SELECT edition_date, lag(edition_date) OVER (ORDER BY edition_date) AS previous_date,
       lead(edition_date) OVER (ORDER BY edition_date) AS next_date,
       row_number() OVER (ORDER BY edition_date) AS ordinal
FROM (SELECT DISTINCT edition_date FROM station_editions)
