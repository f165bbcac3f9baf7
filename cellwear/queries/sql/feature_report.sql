-- Rows dropped and kept by feature building, per series.
SELECT series, count(place) AS n_input, count(place) FILTER (rul IS NULL) AS n_unlabelled,
       count(rul) FILTER (place <= 5) AS n_warmup, count(rul) FILTER (place > 5) AS n_kept,
       count(DISTINCT cell_id) FILTER (rul IS NOT NULL AND place > 5) AS n_cells_kept
FROM cell_series
LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY series, cell_id ORDER BY cycle_index) AS place FROM stored_cycles)
    USING (series)
GROUP BY series
