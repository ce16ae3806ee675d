zip5 AS (
    WITH z AS (
        SELECT *, CASE WHEN regexp_full_match(trim(incident_zip), '[0-9]{5}-[0-9]{4}') THEN substr(trim(incident_zip), 1, 5)
                       ELSE trim(incident_zip) END AS cut
        FROM service_requests
    )
    SELECT * EXCLUDE (cut), cut AS incident_zip5 FROM z WHERE regexp_full_match(cut, '[0-9]{5}') AND cut <> '00000'
)
