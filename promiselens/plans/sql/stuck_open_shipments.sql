-- needs: shipment_features
WITH scan_latest AS (
    SELECT order_id, arg_max_null(status, (scan_ts, scan_id)) AS latest_status, max(scan_ts) AS latest_scan_ts,
        min(scan_ts) AS first_scan_ts, count(DISTINCT scan_id) AS scans, arg_max_null(carrier, (scan_ts, scan_id)) AS carrier
    FROM status_scans GROUP BY order_id
)
SELECT f.order_id, f.carrier, f.current_status, s.latest_status AS last_scan_status, s.latest_scan_ts AS last_scan_ts,
    (epoch_us(TIMESTAMPTZ '2026-03-05 00:00:00+00') - epoch_us(s.latest_scan_ts)) / 3600000000.0 AS hours_since_scan
FROM features f LEFT JOIN scan_latest s ON f.order_id = s.order_id
WHERE f.is_open AND (s.latest_scan_ts IS NULL OR s.latest_scan_ts < TIMESTAMPTZ '2026-03-02 00:00:00+00')
