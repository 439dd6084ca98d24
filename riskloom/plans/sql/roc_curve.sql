SELECT DISTINCT model_name, score AS threshold,
    (sum(target) OVER so_far)::BIGINT AS true_positives,
    (sum(1 - target) OVER so_far)::BIGINT AS false_positives,
    true_positives / nullif(sum(target) OVER whole, 0) AS true_positive_rate,
    false_positives / nullif(sum(1 - target) OVER whole, 0) AS false_positive_rate
FROM labelled_scores
WINDOW whole AS (PARTITION BY model_name), so_far AS (PARTITION BY model_name ORDER BY score DESC)
