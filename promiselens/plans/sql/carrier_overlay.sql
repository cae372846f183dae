-- needs: shipment_features
SELECT order_id, lane_class, carrier, carrier_source AS source FROM features
