-- needs: shipment_features
WITH q AS (
    SELECT carrier, package_amount AS cod_amount,
        CASE WHEN (delivery_date + INTERVAL 2 DAY)::DATE < DATE '2026-03-05' THEN 'Overdue'
             WHEN (delivery_date + INTERVAL 2 DAY)::DATE = DATE '2026-03-05' THEN 'Due Today' ELSE 'Pending' END AS status
    FROM features WHERE is_delivered AND is_cod
)
SELECT carrier, status, count(*)::BIGINT AS shipments, coalesce(sum(cod_amount), 0)::BIGINT AS amount FROM q GROUP BY carrier, status
UNION ALL
SELECT 'ALL', status, count(*)::BIGINT, coalesce(sum(cod_amount), 0)::BIGINT FROM q GROUP BY status
