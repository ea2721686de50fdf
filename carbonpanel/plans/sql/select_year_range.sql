-- uses: feeds
SELECT * FROM emission_years WHERE year BETWEEN 2018 AND 2023
