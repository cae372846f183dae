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
)
SELECT level, ndr_reason, attempt_number::INT AS attempt_number, n::BIGINT AS n, delivered::BIGINT AS delivered,
    delivered::DOUBLE / n AS success_rate
FROM rates
