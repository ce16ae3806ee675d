calendar AS (
    WITH days AS (
        SELECT CAST(unnest(generate_series(
            (SELECT min(CAST(timezone('UTC', created_date) AS DATE)) FROM service_requests),
            (SELECT max(CAST(timezone('UTC', created_date) AS DATE)) FROM service_requests), INTERVAL 1 DAY)) AS DATE) AS asof_date
    ),
    hol AS (
        SELECT region, holiday_name, primary_date,
               coalesce(preholiday_days, 0) AS pre, coalesce(postholiday_days, 0) AS post
        FROM us_holidays WHERE primary_date IS NOT NULL
    ),
    matched AS (
        SELECT d.asof_date, h.region, h.holiday_name, h.primary_date, h.pre, h.post,
               row_number() OVER (PARTITION BY d.asof_date
                                  ORDER BY abs(d.asof_date - h.primary_date), h.primary_date) AS rn
        FROM days d JOIN hol h
          ON d.asof_date BETWEEN h.primary_date - CAST(h.pre AS INTEGER) AND h.primary_date + CAST(h.post AS INTEGER)
    )
    SELECT d.asof_date, m.region, coalesce(m.holiday_name, 'none') AS holiday_name, m.primary_date,
           CAST(coalesce(m.pre, 0) AS BIGINT) AS preholiday_days, CAST(coalesce(m.post, 0) AS BIGINT) AS postholiday_days,
           coalesce(d.asof_date = m.primary_date, false) AS is_holiday,
           CAST(dayofweek(d.asof_date) + 1 AS BIGINT) AS asof_dayofweek,
           CAST(day(d.asof_date) AS BIGINT) AS asof_day,
           CAST(month(d.asof_date) AS BIGINT) AS asof_month,
           CAST(year(d.asof_date) AS BIGINT) AS asof_year,
           CAST(coalesce(d.asof_date - m.primary_date, 0) AS BIGINT) AS days_since_holiday,
           m.primary_date IS NOT NULL AS has_days_since_holiday,
           CAST(12 * year(d.asof_date) + month(d.asof_date) AS BIGINT) AS month_number,
           CAST(360 * year(d.asof_date) + 30 * month(d.asof_date) + day(d.asof_date) AS BIGINT) AS day_number,
           sin(12 * year(d.asof_date) + month(d.asof_date)) AS sin_month_number,
           cos(12 * year(d.asof_date) + month(d.asof_date)) AS cos_month_number,
           sin(360 * year(d.asof_date) + 30 * month(d.asof_date) + day(d.asof_date)) AS sin_day_number,
           cos(360 * year(d.asof_date) + 30 * month(d.asof_date) + day(d.asof_date)) AS cos_day_number
    FROM days d LEFT JOIN (SELECT * FROM matched WHERE rn = 1) m ON d.asof_date = m.asof_date
)
