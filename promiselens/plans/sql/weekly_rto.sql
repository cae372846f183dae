-- needs: shipment_features
SELECT date_trunc('week', order_date)::DATE AS week_start, count(*)::BIGINT AS shipments,
    count(*) FILTER (WHERE is_rto)::BIGINT AS rto,
    round_even(100.0::DOUBLE * count(*) FILTER (WHERE is_rto) / count(*), 1) AS rto_pct
FROM features WHERE order_date IS NOT NULL
GROUP BY 1
