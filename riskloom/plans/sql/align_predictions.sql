SELECT * FROM aligned_scores
