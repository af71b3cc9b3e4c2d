SELECT DISTINCT order_delivery_id, tip_amt,
  (tip_amt - initial_tip_amt) / NULLIF(initial_tip_amt, 0) AS tip_change_ratio,
  tip_amt / NULLIF(final_charge_amt, 0) AS tip_percentage
FROM deliveries
