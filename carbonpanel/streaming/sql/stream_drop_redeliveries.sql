SELECT DISTINCT ON (seq) seq, country, year, metric, value, fetched_at FROM indicator_obs
