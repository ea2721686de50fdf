-- uses: responses
SELECT country, year,
       max(latest) FILTER (metric = 'SP.POP.TOTL') AS sp_pop_totl,
       max(latest) FILTER (metric = 'NY.GDP.PCAP.CD') AS ny_gdp_pcap_cd,
       max(latest) FILTER (metric = 'SI.POV.GAPS') AS si_pov_gaps,
       max(latest) FILTER (metric = 'SP.DYN.LE00.IN') AS sp_dyn_le00_in,
       max(latest) FILTER (metric = 'SE.SEC.ENRR') AS se_sec_enrr,
       max(latest) FILTER (metric = 'SI.POV.GINI') AS si_pov_gini,
       max(latest) FILTER (metric = 'SL.UEM.TOTL.ZS') AS sl_uem_totl_zs
FROM reported
WHERE source = 'indicators'
GROUP BY ALL
