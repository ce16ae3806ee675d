-- uses: clean, complaint_monthly
SELECT agency_code, month_date, rank, complaint_type_normalized, requests FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY agency_code, month_date
                                      ORDER BY requests DESC, complaint_type_normalized) AS BIGINT) AS rank
    FROM complaint_monthly
) WHERE rank <= 5
