-- The cells in service that each series is expected to lose within 20, 50 and 100 cycles.
-- uses: replacement_watchlist, predict_rul, split_named_cells
WITH residuals AS (
    SELECT rul - predicted_rul AS residual
    FROM predict_rul JOIN split_named_cells USING (series, cell_id, cycle_index)
    WHERE split = 'test' AND rul IS NOT NULL
), risks AS (
    SELECT series, horizon_cycles, in_range,
           (SELECT avg((rul_cycles + residual <= horizon_cycles + 1e-9)::INT) FROM residuals) AS risk
    FROM (SELECT *, unnest([20, 50, 100])::BIGINT AS horizon_cycles FROM replacement_watchlist)
)
SELECT series, horizon_cycles, count(*) AS n_cells, count(*) FILTER (NOT in_range) AS n_out_of_range,
       sum(risk) AS expected_failures, sum(risk) / count(*) AS failure_share
FROM risks
GROUP BY series, horizon_cycles
