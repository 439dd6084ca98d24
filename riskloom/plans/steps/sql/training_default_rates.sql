SELECT held_out::INTEGER AS fold, count(*) AS applicants, avg(target) AS default_rate
FROM (SELECT *, unnest(range(1, 6)) AS held_out FROM stable_folds) s
WHERE s.fold <> held_out GROUP BY held_out
