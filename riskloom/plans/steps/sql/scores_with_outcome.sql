SELECT * FROM labelled_scores
