-- uses: responses
-- uses: uploads
-- uses: feeds
SELECT country, year, r.total AS response_total, u.total AS file_total, f.total AS feed_total,
       (greatest(r.total, u.total, f.total) - least(r.total, u.total, f.total))
           / nullif(greatest(abs(r.total), abs(u.total), abs(f.total)), 0) AS spread
FROM first_emissions r FULL JOIN processed_emissions u USING (country, year) FULL JOIN totals f USING (country, year)
WHERE country <> '' AND spread > 0.25
