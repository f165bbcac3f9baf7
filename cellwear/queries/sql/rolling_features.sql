-- Statistics over the last 5, 10 and 20 rows of a cell.
SELECT series, cell_id, cycle_index,
       avg(soh) OVER last_5 AS soh_roll_mean_5,
       if(place = 1, 0, stddev_samp(soh) OVER last_5) AS soh_roll_std_5,
       avg(discharge_capacity) OVER last_5 AS capacity_roll_mean_5,
       if(place = 1, 0, regr_slope(soh, place) OVER last_5) AS soh_fade_rate_5,
       avg(soh) OVER last_10 AS soh_roll_mean_10,
       if(place = 1, 0, stddev_samp(soh) OVER last_10) AS soh_roll_std_10,
       avg(discharge_capacity) OVER last_10 AS capacity_roll_mean_10,
       if(place = 1, 0, regr_slope(soh, place) OVER last_10) AS soh_fade_rate_10,
       avg(soh) OVER last_20 AS soh_roll_mean_20,
       if(place = 1, 0, stddev_samp(soh) OVER last_20) AS soh_roll_std_20,
       avg(discharge_capacity) OVER last_20 AS capacity_roll_mean_20,
       if(place = 1, 0, regr_slope(soh, place) OVER last_20) AS soh_fade_rate_20
FROM (SELECT *, row_number() OVER (PARTITION BY series, cell_id ORDER BY cycle_index) AS place FROM stored_cycles)
WINDOW last_5 AS (PARTITION BY series, cell_id ORDER BY place ROWS 4 PRECEDING),
       last_10 AS (PARTITION BY series, cell_id ORDER BY place ROWS 9 PRECEDING),
       last_20 AS (PARTITION BY series, cell_id ORDER BY place ROWS 19 PRECEDING)
