-- The cycle table once all deliveries are in.
-- uses: accepted_cycles
SELECT *
FROM accepted_cycles
JOIN (SELECT series, cell_id, max(delivered_at) AS last_delivered_at FROM cell_samples GROUP BY ALL)
    USING (series, cell_id)
