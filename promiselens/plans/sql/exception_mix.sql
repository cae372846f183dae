-- needs: shipment_features
SELECT exception_category, outcome_label, count(*)::BIGINT AS shipments,
    round_even(100.0::DOUBLE * count(*) / (SELECT count(*) FROM features), 2)::DOUBLE AS pct
FROM features
GROUP BY exception_category, outcome_label
