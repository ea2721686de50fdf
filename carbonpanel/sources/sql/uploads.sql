-- Uploads with their year, columns and problem; their data rows; and those rows' cells and numbers.
headers AS (
    SELECT *,
           try_cast(regexp_extract(split_part(split_part(path, '/', -1), '.', 1), '(?:^|_)([0-9]{4})$', 1) AS INTEGER)
               AS file_year,
           upload_id = max(upload_id) OVER (PARTITION BY path) AS is_current,
           CASE WHEN trim(header, ' ') <> '' THEN [
               translate(lower(regexp_replace(
                   CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END,
                   '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), ' .', '__')
               FOR cell IN regexp_extract_all(header || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
           ] END AS names
    FROM csv_uploads
),
uploads AS (
    SELECT *,
           CASE WHEN file_year IS NULL THEN 'no_year'
                WHEN names IS NULL THEN 'no_header'
                WHEN NOT list_contains(names, 'country') THEN 'no_country'
                WHEN list_contains(names, '') OR len(list_distinct(names)) < len(names) THEN 'bad_names'
                WHEN source = 'emissions'
                 AND NOT list_has_all(names, ['co2', 'ch4', 'n2o', 'co2e_100yr', 'co2e_20yr', 'total', 'energy'])
                    THEN 'missing_measures'
           END AS problem,
           coalesce(problem, 'missing_measures') = 'missing_measures' AS readable
    FROM headers
),
data_rows AS (
    SELECT uploads.*, line_id, [
               nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
               FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
           ] AS cells
    FROM csv_lines JOIN uploads USING (upload_id)
    WHERE trim(line, ' ') <> ''
),
named_cells AS (
    SELECT *,
           CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS number
    FROM (SELECT upload_id, line_id, unnest(names) AS name, unnest(cells[:len(names)]) AS text
          FROM data_rows WHERE readable)
),
typed_rows AS (
    SELECT upload_id, line_id, source, path, file_year, is_current, problem,
           max(text) FILTER (name = 'country') AS country,
           CASE WHEN bool_or(name = 'year')
                THEN max(number) FILTER (name = 'year' AND number = floor(number) AND number BETWEEN 0 AND 9999)
                ELSE file_year
           END::INTEGER AS own_year,
           max(number) FILTER (name = 'sp_pop_totl') AS sp_pop_totl,
           max(number) FILTER (name = 'ny_gdp_pcap_cd') AS ny_gdp_pcap_cd,
           max(number) FILTER (name = 'si_pov_gaps') AS si_pov_gaps,
           max(number) FILTER (name = 'sp_dyn_le00_in') AS sp_dyn_le00_in,
           max(number) FILTER (name = 'se_sec_enrr') AS se_sec_enrr,
           max(number) FILTER (name = 'si_pov_gini') AS si_pov_gini,
           max(number) FILTER (name = 'sl_uem_totl_zs') AS sl_uem_totl_zs,
           max(number) FILTER (name = 'en_atm_co2e_pc') AS en_atm_co2e_pc,
           sp_pop_totl * en_atm_co2e_pc AS total_emissions,
           max(number) FILTER (name = 'co2') AS co2,
           max(number) FILTER (name = 'ch4') AS ch4,
           max(number) FILTER (name = 'n2o') AS n2o,
           max(number) FILTER (name = 'co2e_100yr') AS co2e_100yr,
           max(number) FILTER (name = 'co2e_20yr') AS co2e_20yr,
           max(number) FILTER (name = 'total') AS total,
           max(number) FILTER (name = 'energy') AS energy,
           max(number) FILTER (name = 'coverage') AS coverage
    FROM named_cells JOIN uploads USING (upload_id)
    GROUP BY upload_id, line_id, source, path, file_year, is_current, problem
),
processed_indicators AS (
    SELECT country, file_year AS year, sp_pop_totl, ny_gdp_pcap_cd, si_pov_gaps, sp_dyn_le00_in, se_sec_enrr,
           si_pov_gini, sl_uem_totl_zs, en_atm_co2e_pc, total_emissions
    FROM typed_rows
    WHERE source = 'indicators' AND is_current
),
processed_emissions AS (
    SELECT country, file_year AS year, sum(co2) AS co2, sum(ch4) AS ch4, sum(n2o) AS n2o,
           sum(co2e_100yr) AS co2e_100yr, sum(co2e_20yr) AS co2e_20yr, sum(total) AS total, sum(energy) AS energy,
           sum(energy) / nullif(sum(total), 0) * 100 AS energy_percent
    FROM typed_rows
    WHERE source = 'emissions' AND is_current AND problem IS NULL
    GROUP BY country, file_year
),
combined AS (SELECT * FROM processed_indicators JOIN processed_emissions USING (country, year)),
file_sums AS (
    SELECT path, country, own_year AS year, name AS measure, coalesce(sum(number), 0) AS amount
    FROM typed_rows JOIN named_cells USING (line_id)
    WHERE source = 'emissions' AND is_current AND country IS NOT NULL AND own_year IS NOT NULL
      AND name NOT IN ('country', 'year')
    GROUP BY ALL
)
