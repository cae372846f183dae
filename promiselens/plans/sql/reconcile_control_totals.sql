-- needs: shipment_features
WITH a AS (
    SELECT count(*) AS total, count(*) FILTER (WHERE is_delivered) AS delivered, count(*) FILTER (WHERE edd_met) AS met,
        count(*) FILTER (WHERE is_rto) AS rto, count(*) FILTER (WHERE is_cod) AS cod, count(*) FILTER (WHERE is_open) AS open
    FROM features
),
computed AS (
    SELECT 'baseline_edd_adherence' AS metric, CASE WHEN delivered > 0 THEN met::DOUBLE / delivered END AS v FROM a
    UNION ALL SELECT 'delivered_share', CASE WHEN total > 0 THEN delivered::DOUBLE / total END FROM a
    UNION ALL SELECT 'rto_share', CASE WHEN total > 0 THEN rto::DOUBLE / total END FROM a
    UNION ALL SELECT 'cod_share', CASE WHEN total > 0 THEN cod::DOUBLE / total END FROM a
    UNION ALL SELECT 'open_share', CASE WHEN total > 0 THEN open::DOUBLE / total END FROM a
)
SELECT c.metric, c.reported_value, k.v AS computed_value, k.v - c.reported_value AS diff, c.tolerance,
    CASE WHEN k.metric IS NULL THEN 'unknown'
         WHEN c.tolerance IS NULL THEN 'info'
         WHEN coalesce(abs(k.v - c.reported_value) <= c.tolerance, false) THEN 'pass'
         ELSE 'fail' END AS status
FROM control_totals c LEFT JOIN computed k ON c.metric = k.metric
