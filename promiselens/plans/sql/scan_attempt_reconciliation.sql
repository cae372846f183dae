-- needs: shipment_features
WITH attempts AS (
    SELECT order_id,
        count(DISTINCT scan_id) FILTER (WHERE status = 'Undelivered')::BIGINT AS failed_attempt_scans,
        max(CASE WHEN status = 'Delivered' THEN 1 ELSE 0 END) AS delivered_scan
    FROM status_scans GROUP BY order_id
)
SELECT f.order_id, f.carrier, f.current_status, f.attempt_number, a.failed_attempt_scans,
    (a.failed_attempt_scans + a.delivered_scan)::BIGINT AS scan_attempts,
    CASE WHEN f.attempt_number IS NULL THEN 'ledger_unknown'
         WHEN f.attempt_number > a.failed_attempt_scans + a.delivered_scan THEN 'ledger_higher'
         ELSE 'scans_higher' END AS kind
FROM features f JOIN attempts a ON f.order_id = a.order_id
WHERE NOT f.is_open AND NOT coalesce(f.attempt_number = a.failed_attempt_scans + a.delivered_scan, false)
