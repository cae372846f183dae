-- needs: shipment_features
SELECT order_id, attempt_number, (attempt_number = 1 AND is_delivered) AS first_attempt_success FROM features
