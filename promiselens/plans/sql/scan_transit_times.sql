WITH per_order AS (
    SELECT order_id,
        min(scan_ts) FILTER (WHERE status = 'Pickup done') AS pickup,
        arg_min_null(scan_ts, (scan_ts, scan_id)) FILTER (WHERE status = 'Delivered') AS delivered,
        arg_min_null(carrier, (scan_ts, scan_id)) FILTER (WHERE status = 'Delivered') AS carrier
    FROM status_scans GROUP BY order_id
),
trips AS (
    SELECT carrier, (epoch_us(delivered) - epoch_us(pickup)) / 3600000000.0 AS hours
    FROM per_order WHERE pickup IS NOT NULL AND delivered IS NOT NULL AND delivered >= pickup
)
SELECT carrier, count(*)::BIGINT AS orders, avg(hours) AS avg_hours, quantile_cont(hours, 0.9) AS p90_hours, max(hours) AS max_hours
FROM trips GROUP BY carrier
