-- Rows, cells and worn-out cells per series after ingestion.
-- uses: accepted_cycles
SELECT series, count(*) AS n_rows, count(DISTINCT cell_id) AS n_cells, count(*) FILTER (rul = 0) AS n_worn_out
FROM accepted_cycles
GROUP BY series
