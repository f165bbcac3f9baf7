-- The training table after the cycles beyond 100 have been merged into it.
-- uses: feature_matrix
SELECT feature_matrix.*,
       CASE WHEN cycle_index > 100 THEN 'inserted' WHEN last_cycle > 100 THEN 'updated' ELSE 'kept' END AS last_change
FROM feature_matrix
JOIN (SELECT series, cell_id, max(cycle_index) AS last_cycle FROM stored_cycles GROUP BY ALL) USING (series, cell_id)
