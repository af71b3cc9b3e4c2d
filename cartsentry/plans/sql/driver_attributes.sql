SELECT DISTINCT id, reliability_score, experienced_shopper, driver_delivery_multiple, has_vehicle,
  has_active_card, percentile_rank
FROM drivers
