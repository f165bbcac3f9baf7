-- The labelled cycles of cells that have at least 50.
-- uses: extract_cycles
SELECT * FROM extract_cycles QUALIFY count(*) OVER (PARTITION BY series, cell_id) >= 50
