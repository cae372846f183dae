-- needs: shipment_features
WITH a AS (
    SELECT count(*) AS total, count(*) FILTER (WHERE is_delivered) AS delivered, count(*) FILTER (WHERE edd_met) AS met,
        count(*) FILTER (WHERE has_ndr) AS ndr, count(*) FILTER (WHERE is_rto) AS rto,
        count(*) FILTER (WHERE is_cod) AS cod, count(*) FILTER (WHERE is_cod AND is_rto) AS cod_rto,
        count(*) FILTER (WHERE NOT is_cod) AS prepaid, count(*) FILTER (WHERE NOT is_cod AND is_rto) AS prepaid_rto,
        count(*) FILTER (WHERE is_open) AS open, max(order_date) AS latest_order_date
    FROM features
),
b AS (SELECT *, CASE WHEN delivered > 0 THEN round_even(met::DOUBLE / delivered, 4) END AS adh FROM a)
SELECT total::BIGINT AS total_shipments, delivered::BIGINT AS delivered, met::BIGINT AS edd_met,
    adh AS baseline_adherence,
    round_even(100.0::DOUBLE * (0.95::DOUBLE - adh), 2) AS gap_to_target_pp,
    CASE WHEN total > 0 THEN round_even(100.0::DOUBLE * ndr / total, 2) END AS ndr_rate_pct,
    CASE WHEN total > 0 THEN round_even(100.0::DOUBLE * rto / total, 2) END AS rto_rate_pct,
    CASE WHEN cod > 0 THEN round_even(100.0::DOUBLE * cod_rto / cod, 2) END AS cod_rto_pct,
    CASE WHEN prepaid > 0 THEN round_even(100.0::DOUBLE * prepaid_rto / prepaid, 2) END AS prepaid_rto_pct,
    open::BIGINT AS open_shipments, latest_order_date
FROM b
