-- uses: uploads
WITH indicators AS (
    SELECT country, own_year AS year, sp_pop_totl, ny_gdp_pcap_cd, si_pov_gaps, sp_dyn_le00_in, se_sec_enrr,
           si_pov_gini, sl_uem_totl_zs, en_atm_co2e_pc, total_emissions, coverage AS coverage_wb
    FROM typed_rows
    WHERE source = 'indicators' AND is_current
),
emissions AS (
    SELECT country, year,
           max(amount) FILTER (measure = 'co2') AS co2,
           max(amount) FILTER (measure = 'ch4') AS ch4,
           max(amount) FILTER (measure = 'n2o') AS n2o,
           max(amount) FILTER (measure = 'co2e_100yr') AS co2e_100yr,
           max(amount) FILTER (measure = 'co2e_20yr') AS co2e_20yr,
           max(amount) FILTER (measure = 'total') AS total,
           max(amount) FILTER (measure = 'energy') AS energy,
           max(amount) FILTER (measure = 'coverage') AS coverage_ct
    FROM file_sums
    GROUP BY path, country, year
)
SELECT * FROM indicators FULL JOIN emissions USING (country, year)
