-- The stored cycles after each series with new results has been replaced.
-- uses: accepted_cycles
SELECT * FROM accepted_cycles
UNION ALL BY NAME
SELECT * FROM stored_cycles
WHERE series IN (SELECT series FROM cell_series) AND series NOT IN (SELECT series FROM accepted_cycles)
