-- needs: shipment_features
WITH seen AS (
    SELECT order_id, status, scan_ts::TIMESTAMPTZ AS scan_ts FROM status_scans
    WHERE scan_ts::TIMESTAMPTZ < TIMESTAMPTZ '2026-03-06 00:00:00+00'
),
due AS (
    SELECT order_id, 'pickup' AS stage, (order_date + 2)::TIMESTAMPTZ AS deadline FROM features
    UNION ALL
    SELECT order_id, 'promise', (edd + 1)::TIMESTAMPTZ FROM features
),
ended AS (
    SELECT due.order_id, stage, deadline,
        min(scan_ts) FILTER (WHERE CASE stage WHEN 'pickup' THEN status <> 'Order Packed' ELSE status IN ('Delivered', 'RTO', 'Lost') END) AS ended_ts
    FROM due JOIN seen ON seen.order_id = due.order_id
    GROUP BY due.order_id, stage, deadline
)
SELECT order_id, stage, deadline, ended_ts,
    (epoch_us(coalesce(ended_ts, TIMESTAMPTZ '2026-03-06 00:00:00+00')) - epoch_us(deadline)) / 3600000000.0::DOUBLE AS hours_late
FROM ended
WHERE deadline <= TIMESTAMPTZ '2026-03-06 00:00:00+00' AND (ended_ts IS NULL OR ended_ts >= deadline)
