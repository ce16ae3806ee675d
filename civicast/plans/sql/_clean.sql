clean AS (
    SELECT *,
        CASE WHEN agency LIKE 'M%S OFFICE OF SPECIAL ENFORCEMENT' THEN 'MOSE'
             WHEN agency = '3-1-1' THEN 'HELPLINE'
             ELSE agency END AS agency_code,
        CASE WHEN agency LIKE 'M%S OFFICE OF SPECIAL ENFORCEMENT'
               OR agency IN ('3-1-1', 'DCAS', 'ACS', 'TAX', 'DVS', 'DCP', 'DORIS', 'FDNY', 'TAT', 'COIB', 'CEO', 'MOC', 'OMB')
             THEN 'OTHER' ELSE agency END AS agency_group_code,
        lower(CASE WHEN agency LIKE 'M%S OFFICE OF SPECIAL ENFORCEMENT' THEN 'MOSE'
                   WHEN agency = '3-1-1' THEN 'HELPLINE' ELSE agency END)
            || '-' || replace(regexp_replace(lower(complaint_type), '[^a-zA-Z0-9 ]', '', 'g'), ' ', '-')
            AS complaint_type_normalized,
        CAST(date_sub('hour', created_date, closed_date) AS BIGINT) AS hours_to_close
    FROM service_requests
)
