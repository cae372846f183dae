-- needs: shipment_features
SELECT order_id, order_date, pickup_date, delivery_date,
    CASE WHEN coalesce(pickup_date < order_date, false) AND coalesce(delivery_date < pickup_date, false) THEN 'both'
         WHEN coalesce(pickup_date < order_date, false) THEN 'pickup_before_order'
         ELSE 'delivery_before_pickup' END AS violation,
    CASE WHEN coalesce(pickup_date < order_date, false) THEN datediff('day', order_date, pickup_date)
         ELSE datediff('day', pickup_date, delivery_date) END::INT AS gap_days
FROM clean
WHERE coalesce(pickup_date < order_date, false) OR coalesce(delivery_date < pickup_date, false)
