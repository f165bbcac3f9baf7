-- One row per finite dropout pass, numbered in pass order.
SELECT draw_set_id, model_version, y_true, draw, count(*) OVER (PARTITION BY draw_set_id) AS n_finite,
       row_number() OVER (PARTITION BY draw_set_id ORDER BY place) AS pass_no
FROM (SELECT draw_set_id, model_version, y_true, unnest(draws) AS draw, generate_subscripts(draws, 1) AS place
      FROM dropout_draws)
WHERE isfinite(draw)
