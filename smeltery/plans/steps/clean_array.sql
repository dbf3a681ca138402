SELECT id, coalesce([item FOR item IN technologies IF trim(item, ' ') <> ''], []) AS technologies
FROM projects
