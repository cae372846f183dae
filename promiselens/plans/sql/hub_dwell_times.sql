WITH unique_scans AS (SELECT DISTINCT scan_id, order_id, scan_ts, hub, carrier FROM status_scans),
dwells AS (
    SELECT hub, carrier, order_id,
        (epoch_us(lead(scan_ts) OVER (PARTITION BY order_id ORDER BY scan_ts, scan_id)) - epoch_us(scan_ts)) / 3600000000.0 AS hours
    FROM unique_scans
)
SELECT hub, carrier, count(*)::BIGINT AS dwells, count(DISTINCT order_id)::BIGINT AS shipments,
    quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours, max(hours) AS max_hours
FROM dwells WHERE hours IS NOT NULL GROUP BY hub, carrier
