-- needs: shipment_features
WITH scoped AS (
    SELECT carrier,
        (is_delivered AND coalesce(delivery_date > edd, false)) OR is_rto OR is_lost OR is_open AS breached
    FROM features WHERE edd <= DATE '2026-02-28'
),
agg AS (
    SELECT carrier, count(*) AS volume, count(*) FILTER (WHERE breached) AS breaches FROM scoped GROUP BY carrier
)
SELECT carrier, volume::BIGINT AS volume, breaches::BIGINT AS breaches,
    round_even(100.0::DOUBLE * breaches / volume, 1) AS breach_pct,
    round_even(100.0 - round_even(100.0::DOUBLE * breaches / volume, 1), 1) AS adherence_pct
FROM agg
