-- needs: shipment_features
SELECT order_id, current_status, payment_mode, ndr_reason, customer_pincode, warehouse_pincode,
    order_date, pickup_date, first_attempt_date, delivery_date, edd, package_amount, dq_flags
FROM clean
