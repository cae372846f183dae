-- needs: shipment_features
SELECT order_id, order_dow, order_week, is_weekend_order, shipment_ageing_days, order_to_pickup_days,
    pickup_to_delivery_days, order_to_delivery_days, edd_days_promised
FROM features
