-- needs: shipment_features
WITH counts AS (
    SELECT ndr_reason, count(*) AS shipments FROM features WHERE has_ndr GROUP BY ndr_reason
)
SELECT row_number() OVER (ORDER BY shipments DESC, ndr_reason)::INT AS rank, ndr_reason, shipments::BIGINT AS shipments,
    round_even(100.0::DOUBLE * sum(shipments) OVER (ORDER BY shipments DESC, ndr_reason ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        / sum(shipments) OVER (), 1) AS cumulative_pct
FROM counts
