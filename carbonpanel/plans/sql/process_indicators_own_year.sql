-- uses: uploads
SELECT file_year, country, own_year AS year, sp_pop_totl, ny_gdp_pcap_cd, si_pov_gaps, sp_dyn_le00_in, se_sec_enrr,
       si_pov_gini, sl_uem_totl_zs, en_atm_co2e_pc, total_emissions
FROM typed_rows
WHERE source = 'indicators' AND is_current
