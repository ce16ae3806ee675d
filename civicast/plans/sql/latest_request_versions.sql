SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY unique_key
        ORDER BY closed_date IS NOT NULL DESC, resolution_action_updated_date DESC NULLS LAST, closed_date DESC NULLS LAST,
                 created_date DESC NULLS LAST, agency DESC NULLS LAST, complaint_type DESC NULLS LAST,
                 descriptor DESC NULLS LAST, location_type DESC NULLS LAST, incident_zip DESC NULLS LAST,
                 incident_address DESC NULLS LAST, borough DESC NULLS LAST, status DESC NULLS LAST,
                 resolution_description DESC NULLS LAST, open_data_channel_type DESC NULLS LAST,
                 latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS rn
    FROM service_requests
) WHERE rn = 1
