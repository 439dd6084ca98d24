SELECT column_name, level_name, count(*) AS applicants, sum(target)::BIGINT AS defaults,
    avg(target) AS default_rate,
    avg(target) / nullif((SELECT avg(target) FROM labelled_forms), 0) AS lift
FROM form_levels WHERE stated AND target IS NOT NULL GROUP BY column_name, level_name
