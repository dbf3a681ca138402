WITH months AS (
    SELECT row_id, coalesce(strftime($known_date(value), '%Y-%m'), '0000-01') AS month
    FROM raw_cells
    WHERE table_name = 'tasks' AND column_name = 'created_date'
), flagged AS (
    SELECT
        month,
        column_name,
        count(*) FILTER ($gap(value)) AS null_count,
        count(*) AS row_count,
        $flag(100 * null_count / row_count) AS flag
    FROM raw_cells
    JOIN months USING (row_id)
    WHERE table_name = 'tasks'
    GROUP BY month, column_name
), compared AS (
    SELECT
        *,
        (
            SELECT arg_max(earlier.flag, earlier.month)
            FROM flagged AS earlier
            WHERE earlier.column_name = flagged.column_name
                AND earlier.month < flagged.month AND earlier.month <> '0000-01'
        ) AS previous_flag
    FROM flagged
)
SELECT
    *,
    concat(previous_flag, '>', flag) IN ('Green>Yellow', 'Green>Red', 'Yellow>Red') AS alert
FROM compared
