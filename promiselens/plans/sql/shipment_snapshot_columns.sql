-- needs: shipment_features
SELECT order_id, recorded_carrier AS carrier, lane_class, customer_city, current_status, outcome_label,
    strftime(order_date, '%Y-%m-%d') AS order_date, NULL::DOUBLE AS edd_risk_score
FROM features
