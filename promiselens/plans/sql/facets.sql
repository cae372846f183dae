-- needs: shipment_features
SELECT list_sort(list_distinct(list(carrier))) AS carriers,
    list_sort(list_distinct(list(lane_class))) AS lane_classes,
    list_sort(list_distinct(list(payment_mode))) AS payment_modes,
    list_sort(list_distinct(list(current_status))) AS statuses
FROM features
