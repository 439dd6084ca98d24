SELECT * FROM stable_folds
