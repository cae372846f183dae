WITH d AS (
    SELECT DISTINCT scan_id, status, scan_ts, carrier FROM status_scans
    WHERE NOT ((epoch_us(received_ts) - epoch_us(scan_ts)) / 3600000000.0 > 48)
)
SELECT (scan_ts AT TIME ZONE 'UTC')::DATE AS day, carrier, count(*)::BIGINT AS scans,
    count(*) FILTER (WHERE status = 'Undelivered')::BIGINT AS undelivered,
    count(*) FILTER (WHERE status = 'RTO')::BIGINT AS rto,
    count(*) FILTER (WHERE status = 'Lost')::BIGINT AS lost,
    round_even(100.0::DOUBLE * count(*) FILTER (WHERE status IN ('Undelivered', 'RTO', 'Lost')) / count(*), 2) AS exception_pct
FROM d GROUP BY 1, carrier
