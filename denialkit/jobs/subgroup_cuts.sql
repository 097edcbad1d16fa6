-- Median facility-based share and volume terciles over provider-years.
SELECT quantile_cont(hosp_based, 0.5) AS hosp_median,
       quantile_cont(log_volume, 1.0 / 3) AS vol_t1, quantile_cont(log_volume, 2.0 / 3) AS vol_t2
FROM {{analysis_panel}} p
