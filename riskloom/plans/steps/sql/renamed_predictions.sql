SELECT sk_id_curr AS applicant, model_name AS model, if(isnan(score), NULL, score) AS probability
FROM model_scores
