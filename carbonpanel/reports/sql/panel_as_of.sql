WITH indicators AS (
    SELECT country, year,
           arg_max(value, seq) FILTER (isfinite(value) AND metric = 'SP.POP.TOTL') AS sp_pop_totl,
           arg_max(value, seq) FILTER (isfinite(value) AND metric = 'NY.GDP.PCAP.CD') AS ny_gdp_pcap_cd,
           arg_max(value, seq) FILTER (isfinite(value) AND metric = 'SI.POV.GAPS') AS si_pov_gaps,
           arg_max(value, seq) FILTER (isfinite(value) AND metric = 'SP.DYN.LE00.IN') AS sp_dyn_le00_in,
           arg_max(value, seq) FILTER (isfinite(value) AND metric = 'SE.SEC.ENRR') AS se_sec_enrr,
           arg_max(value, seq) FILTER (isfinite(value) AND metric = 'SI.POV.GINI') AS si_pov_gini,
           arg_max(value, seq) FILTER (isfinite(value) AND metric = 'SL.UEM.TOTL.ZS') AS sl_uem_totl_zs
    FROM indicator_obs
    WHERE fetched_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    GROUP BY ALL
),
emissions AS (
    SELECT country, year, sum(total) FILTER (isfinite(total)) AS total, sum(energy) FILTER (isfinite(energy)) AS energy
    FROM emission_rows
    WHERE fetched_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    GROUP BY ALL
)
SELECT *, energy / nullif(total, 0) * 100 AS energy_percent
FROM indicators JOIN emissions USING (country, year)
WHERE country <> ''
