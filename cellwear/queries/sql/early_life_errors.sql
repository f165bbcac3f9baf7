-- Errors in the first 20 cycles and afterwards.
-- uses: scored_predictions
SELECT model_version, eval_set, if(cycle_index <= 20, 'early', 'later') AS life_stage, count(*) AS n_rows,
       count(DISTINCT cell_id) AS n_cells, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae, avg(miss) AS bias
FROM scored_predictions
GROUP BY ALL
