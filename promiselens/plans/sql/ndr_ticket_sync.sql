WITH versions AS (
    SELECT order_id, ingest_seq, updated_at, trim(current_status) AS status, coalesce(ndr_reason, 'Not Applicable') AS reason
    FROM shipment_ledger WHERE order_id IS NOT NULL
),
cases AS (
    SELECT t.run, v.order_id, v.status, v.reason,
        coalesce(v.status IN ('In-Transit', 'Out of delivery', 'Pickup done', 'Order Packed'), false) AND v.reason <> 'Not Applicable' AS is_case
    FROM (VALUES (0, TIMESTAMPTZ '2026-02-26 00:00:00+00'), (1, TIMESTAMPTZ '2026-03-05 00:00:00+00')) t(run, until)
    JOIN versions v ON v.updated_at < t.until
    QUALIFY row_number() OVER (PARTITION BY t.run, v.order_id ORDER BY v.ingest_seq DESC) = 1
)
SELECT n.order_id,
    CASE WHEN n.is_case AND coalesce(o.is_case, false) THEN 'update' WHEN n.is_case THEN 'create' ELSE 'close' END AS change,
    n.status AS current_status, n.reason AS ndr_reason
FROM (SELECT * FROM cases WHERE run = 1) n LEFT JOIN (SELECT * FROM cases WHERE run = 0) o ON n.order_id = o.order_id
WHERE n.is_case <> coalesce(o.is_case, false) OR (n.is_case AND (n.status <> o.status OR n.reason <> o.reason))
