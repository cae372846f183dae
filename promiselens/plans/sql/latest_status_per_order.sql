WITH scan_latest AS (
    SELECT order_id, arg_max_null(status, (scan_ts, scan_id)) AS latest_status, max(scan_ts) AS latest_scan_ts,
        min(scan_ts) AS first_scan_ts, count(DISTINCT scan_id) AS scans, arg_max_null(carrier, (scan_ts, scan_id)) AS carrier
    FROM status_scans GROUP BY order_id
)
SELECT order_id, latest_status, latest_scan_ts, first_scan_ts, scans::BIGINT AS scans, carrier FROM scan_latest
