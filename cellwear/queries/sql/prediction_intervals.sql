-- The estimate, spread and 90% interval of each set of passes.
-- uses: finite_draws
SELECT draw_set_id, count(draw) AS n_draws, avg(draw) AS rul_mean, stddev_samp(draw) AS rul_std,
       quantile_cont(draw, 0.05) AS lower_bound, quantile_cont(draw, 0.95) AS upper_bound
FROM dropout_draws LEFT JOIN finite_draws USING (draw_set_id)
GROUP BY draw_set_id
