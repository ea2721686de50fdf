-- uses: feeds
SELECT country, year,
       arg_max(value, seq) FILTER (metric = 'SP.POP.TOTL') AS sp_pop_totl,
       arg_max(value, seq) FILTER (metric = 'NY.GDP.PCAP.CD') AS ny_gdp_pcap_cd,
       arg_max(value, seq) FILTER (metric = 'SI.POV.GAPS') AS si_pov_gaps,
       arg_max(value, seq) FILTER (metric = 'SP.DYN.LE00.IN') AS sp_dyn_le00_in,
       arg_max(value, seq) FILTER (metric = 'SE.SEC.ENRR') AS se_sec_enrr,
       arg_max(value, seq) FILTER (metric = 'SI.POV.GINI') AS si_pov_gini,
       arg_max(value, seq) FILTER (metric = 'SL.UEM.TOTL.ZS') AS sl_uem_totl_zs,
       max(seq) AS last_seq
FROM observations SEMI JOIN indicator_codes USING (metric)
GROUP BY ALL
