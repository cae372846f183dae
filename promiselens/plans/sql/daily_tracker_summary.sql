-- needs: shipment_features
WITH b AS (
    SELECT *, (is_delivered AND coalesce(delivery_date > edd, false)) OR is_rto OR is_lost OR is_open AS breached
    FROM features
),
agg AS (
    SELECT count(*) FILTER (WHERE edd <= DATE '2026-02-28') AS in_scope,
        count(*) FILTER (WHERE edd <= DATE '2026-02-28' AND breached) AS breached,
        count(*) FILTER (WHERE edd = DATE '2026-02-27' AND breached) AS yesterday_breached,
        count(*) FILTER (WHERE is_open AND edd = DATE '2026-02-28') AS today_at_risk,
        count(*) FILTER (WHERE edd = DATE '2026-02-27' AND is_open AND attempt_number = 0) AS yesterday_not_attempted
    FROM b
)
SELECT DATE '2026-02-28' AS as_of, in_scope::BIGINT AS in_scope, breached::BIGINT AS breached,
    CASE WHEN in_scope > 0 THEN round_even(100.0::DOUBLE * breached / in_scope, 1) END AS breach_pct,
    yesterday_breached::BIGINT AS yesterday_breached, today_at_risk::BIGINT AS today_at_risk,
    yesterday_not_attempted::BIGINT AS yesterday_not_attempted
FROM agg
