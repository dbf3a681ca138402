SELECT
    id,
    budget::DOUBLE AS budget,
    TRY_CAST(team_size AS INTEGER) AS team_size,
    TRY_CAST(dependencies AS INTEGER) AS dependencies,
    TRY_CAST(milestones_completed AS INTEGER) AS milestones_completed,
    TRY_CAST(total_milestones AS INTEGER) AS total_milestones
FROM projects
