-- needs: shipment_features
WITH rates AS (
    SELECT 'reason_attempt' AS level, ndr_reason, attempt_number, count(*) AS n, count(*) FILTER (WHERE is_delivered) AS delivered
    FROM features WHERE NOT is_open AND has_ndr GROUP BY ndr_reason, attempt_number
    UNION ALL
    SELECT 'reason', ndr_reason, NULL, count(*), count(*) FILTER (WHERE is_delivered)
    FROM features WHERE NOT is_open AND has_ndr GROUP BY ndr_reason
    UNION ALL
    SELECT 'global', NULL, NULL, count(*), count(*) FILTER (WHERE is_delivered)
    FROM features WHERE NOT is_open AND has_ndr HAVING count(*) > 0
),
q0 AS (
    SELECT f.*, pr.delivered::DOUBLE / pr.n AS pair_rate, rr.delivered::DOUBLE / rr.n AS reason_rate,
        (SELECT delivered::DOUBLE / n FROM rates WHERE level = 'global') AS global_rate
    FROM features f
    LEFT JOIN rates pr ON pr.level = 'reason_attempt' AND pr.n >= 10 AND f.ndr_reason = pr.ndr_reason AND f.attempt_number = pr.attempt_number
    LEFT JOIN rates rr ON rr.level = 'reason' AND f.ndr_reason = rr.ndr_reason
    WHERE f.is_open AND f.has_ndr
),
q1 AS (
    SELECT *, round_even(coalesce(pair_rate, reason_rate, global_rate)::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE AS p_success,
        CASE WHEN pair_rate IS NOT NULL THEN 'empirical' WHEN reason_rate IS NOT NULL THEN 'reason' ELSE 'global' END AS basis
    FROM q0
),
queue AS (
    SELECT *, CASE WHEN ndr_high_risk_reason OR attempt_number >= 3 OR coalesce(p_success < 0.4, false) THEN 'P1 - Urgent'
                   WHEN coalesce(p_success < 0.65, false) THEN 'P2 - High' ELSE 'P3 - Standard' END AS priority
    FROM q1
),
routed AS (
    SELECT *,
        CASE WHEN attempt_number >= 2 OR (is_cod AND ndr_reason = 'COD payment declined' AND coalesce(package_amount >= 2000, false))
                  OR coalesce(datediff('day', first_attempt_date, DATE '2026-03-05') * 24.0 >= 36, false) OR ndr_high_risk_reason
             THEN 'Manual Agent Call' WHEN ndr_email_backup THEN 'Email' ELSE 'IVR' END AS channel,
        ndr_whatsapp_action AS also_whatsapp,
        (datediff('day', first_attempt_date, DATE '2026-03-05') * 24.0)::DOUBLE AS age_hours,
        list_filter([
            CASE WHEN attempt_number >= 2 THEN 'repeat_failure' END,
            CASE WHEN is_cod AND ndr_reason = 'COD payment declined' AND coalesce(package_amount >= 2000, false) THEN 'cod_dispute' END,
            CASE WHEN coalesce(datediff('day', first_attempt_date, DATE '2026-03-05') * 24.0 >= 36, false) THEN 'aged' END,
            CASE WHEN ndr_high_risk_reason THEN 'high_risk_reason' END], lambda x: x IS NOT NULL) AS triggers
    FROM queue
)
SELECT row_number() OVER (ORDER BY CASE priority WHEN 'P1 - Urgent' THEN 0 WHEN 'P2 - High' THEN 1 ELSE 2 END,
        attempt_number DESC, order_id)::BIGINT AS call_order,
    order_id, shipment_uid AS lookup_key, awb, channel, priority, ndr_reason, attempt_number
FROM routed WHERE channel IN ('IVR', 'Manual Agent Call')
