-- needs: shipment_features
SELECT carrier, attempt_number, count(*)::BIGINT AS shipments,
    count(*) FILTER (WHERE is_delivered)::BIGINT AS delivered,
    count(*) FILTER (WHERE is_rto)::BIGINT AS rto,
    count(*) FILTER (WHERE is_lost)::BIGINT AS lost,
    round_even(100.0::DOUBLE * count(*) FILTER (WHERE is_delivered) / count(*), 1) AS delivered_pct
FROM features WHERE NOT is_open AND has_ndr
GROUP BY 1, 2
