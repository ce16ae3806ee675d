-- uses: clean
SELECT agency, any_value(agency_code) AS agency_code, any_value(agency_group_code) AS agency_group_code,
       CAST(count(*) AS BIGINT) AS rows
FROM clean GROUP BY agency
