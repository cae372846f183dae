-- needs: shipment_features
WITH spans AS (
    SELECT order_id, (min(scan_ts) AT TIME ZONE 'UTC')::DATE AS opened,
        (min(scan_ts) FILTER (WHERE status IN ('Delivered', 'RTO', 'Lost')) AT TIME ZONE 'UTC')::DATE AS closed
    FROM status_scans GROUP BY order_id
),
book AS (SELECT f.carrier, f.edd, s.opened, s.closed FROM features f JOIN spans s ON f.order_id = s.order_id),
days AS (SELECT unnest(generate_series(DATE '2026-01-01', DATE '2026-03-05', INTERVAL 1 DAY))::DATE AS as_of)
SELECT d.as_of, b.carrier,
    count(*) FILTER (WHERE opened = as_of) AS opened,
    count(*) FILTER (WHERE closed = as_of) AS closed,
    count(*) FILTER (WHERE opened <= as_of AND (closed IS NULL OR closed > as_of)) AS open_end,
    count(*) FILTER (WHERE opened <= as_of AND (closed IS NULL OR closed > as_of) AND edd <= as_of) AS past_promise
FROM days d CROSS JOIN book b GROUP BY d.as_of, b.carrier
