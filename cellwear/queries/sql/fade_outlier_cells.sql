-- Cells whose fade is far from the median of their series.
WITH slopes AS (
    SELECT series, cell_id, regr_slope(soh, cycle_index) AS fade_slope
    FROM stored_cycles
    GROUP BY series, cell_id
    HAVING count(*) >= 2
), centred AS (
    SELECT *, median(fade_slope) OVER (PARTITION BY series) AS series_median FROM slopes
), spread AS (
    SELECT *, median(abs(fade_slope - series_median)) OVER (PARTITION BY series) AS series_mad FROM centred
)
SELECT *, abs(fade_slope - series_median) > 5 * series_mad + 1e-12 AS is_outlier FROM spread
