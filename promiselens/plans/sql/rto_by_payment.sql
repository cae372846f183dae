-- needs: shipment_features
SELECT payment_mode, count(*)::BIGINT AS shipments, count(*) FILTER (WHERE is_rto)::BIGINT AS rto,
    round_even(100.0::DOUBLE * count(*) FILTER (WHERE is_rto) / count(*), 2) AS rto_pct,
    CASE WHEN count(*) FILTER (WHERE is_delivered) > 0 THEN
        round_even(100.0::DOUBLE * count(*) FILTER (WHERE edd_met) / count(*) FILTER (WHERE is_delivered), 2) END AS delivered_adherence_pct
FROM features
GROUP BY payment_mode
