agency_grid AS (
    SELECT k.agency_code, c.asof_date
    FROM (SELECT DISTINCT agency_code FROM clean WHERE agency_code IS NOT NULL) k CROSS JOIN calendar c
)
