-- The training table tagged by dataset.
-- uses: feature_matrix
SELECT dataset, feature_matrix.* FROM feature_matrix JOIN cell_series USING (series)
