-- needs: shipment_features
SELECT order_id, shipment_uid, awb FROM features
