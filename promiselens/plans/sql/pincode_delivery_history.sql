-- needs: shipment_features
WITH b AS (SELECT order_id, order_date, first_attempt_date, has_ndr, customer_pincode AS pin, substr(customer_pincode, 1, 3) AS area FROM features),
near AS (
    SELECT x.order_id, count(*) FILTER (WHERE o.pin = x.pin) AS pin_attempts, count(*) FILTER (WHERE o.pin = x.pin AND o.has_ndr) AS pin_ndr,
        count(*) AS area_attempts, count(*) FILTER (WHERE o.has_ndr) AS area_ndr
    FROM b x JOIN b o ON o.area = x.area AND o.first_attempt_date < x.order_date AND o.order_id <> x.order_id
    GROUP BY x.order_id
)
SELECT b.order_id, b.area,
    CASE WHEN pin IS NOT NULL AND order_date IS NOT NULL THEN coalesce(pin_attempts, 0) END AS pin_attempts,
    CASE WHEN pin IS NOT NULL AND order_date IS NOT NULL THEN coalesce(pin_ndr, 0) END AS pin_ndr,
    CASE WHEN pin IS NOT NULL AND order_date IS NOT NULL THEN coalesce(area_attempts, 0) END AS area_attempts,
    CASE WHEN pin IS NOT NULL AND order_date IS NOT NULL THEN coalesce(area_ndr, 0) END AS area_ndr
FROM b LEFT JOIN near ON b.order_id = near.order_id
