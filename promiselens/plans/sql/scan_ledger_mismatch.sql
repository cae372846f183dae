-- needs: shipment_features
WITH scan_latest AS (
    SELECT order_id, arg_max_null(status, (scan_ts, scan_id)) AS latest_status, max(scan_ts) AS latest_scan_ts,
        min(scan_ts) AS first_scan_ts, count(DISTINCT scan_id) AS scans, arg_max_null(carrier, (scan_ts, scan_id)) AS carrier
    FROM status_scans GROUP BY order_id
)
SELECT c.order_id, c.current_status AS ledger_status, s.latest_status AS scan_status,
    CASE WHEN s.order_id IS NULL THEN 'ledger_only' ELSE 'mismatch' END AS kind
FROM clean c LEFT JOIN scan_latest s ON c.order_id = s.order_id
WHERE (s.order_id IS NOT NULL AND (coalesce(c.current_status IN ('Delivered', 'RTO', 'Lost'), false)
        OR coalesce(s.latest_status IN ('Delivered', 'RTO', 'Lost'), false))
       AND NOT coalesce(c.current_status = s.latest_status, false))
   OR (s.order_id IS NULL AND coalesce(c.current_status IN ('Delivered', 'RTO', 'Lost'), false))
