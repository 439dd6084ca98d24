SELECT if(fold = 1, 'validation', 'training') AS role, * FROM stable_folds
