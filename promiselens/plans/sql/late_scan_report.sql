WITH d AS (
    SELECT DISTINCT ON (scan_id) * FROM status_scans
),
h AS (
    SELECT (received_ts AT TIME ZONE 'UTC')::DATE AS received_day, carrier,
        (epoch_us(received_ts) - epoch_us(scan_ts)) / 3600000000.0 AS delay
    FROM d
)
SELECT received_day, carrier, count(*)::BIGINT AS scans, count(*) FILTER (WHERE delay > 48)::BIGINT AS late_scans,
    round_even(100.0::DOUBLE * count(*) FILTER (WHERE delay > 48) / count(*), 2) AS late_pct,
    max(delay) AS max_delay_hours
FROM h GROUP BY received_day, carrier
