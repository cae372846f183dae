-- needs: shipment_features
SELECT order_id, lane_class, transit_sla_days, transit_actual_days, is_delivered, is_rto, is_lost, is_open,
    edd_met, pickup_sla_breach, carrier_sla_breach, has_ndr, is_cod, outcome_label
FROM features
