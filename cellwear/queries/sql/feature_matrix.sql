-- The training table.
-- uses: scoring_features
SELECT * FROM scoring_features WHERE rul IS NOT NULL
