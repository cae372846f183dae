-- needs: shipment_features
SELECT order_id, dest_zone, distance_km, lane, destination_hub FROM features
