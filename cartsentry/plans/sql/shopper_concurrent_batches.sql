WITH runs AS (
    SELECT DISTINCT s.shopper_id, s.batch_id, p.warehouse_location_id, p.picking_started_at, p.delivery_completed_at
    FROM pos_swipes s JOIN picking_sets p ON p.id = s.batch_id
    WHERE s.shopper_id IS NOT NULL AND p.picking_started_at < p.delivery_completed_at),
depths AS (
    SELECT a.shopper_id, a.picking_started_at AS at, count(DISTINCT b.batch_id) AS depth
    FROM runs a JOIN runs b ON a.shopper_id = b.shopper_id
        AND b.picking_started_at <= a.picking_started_at AND b.delivery_completed_at > a.picking_started_at
    GROUP BY ALL),
others AS (
    SELECT a.shopper_id, a.batch_id, count(*) AS n, count(*) FILTER (a.warehouse_location_id != b.warehouse_location_id) AS elsewhere
    FROM runs a JOIN runs b ON a.shopper_id = b.shopper_id AND a.batch_id != b.batch_id
        AND a.picking_started_at < b.delivery_completed_at AND b.picking_started_at < a.delivery_completed_at
    GROUP BY ALL),
most AS (
    SELECT r.shopper_id, r.batch_id, max(d.depth) AS depth
    FROM runs r JOIN depths d ON d.shopper_id = r.shopper_id
        AND d.at >= r.picking_started_at AND d.at < r.delivery_completed_at
    GROUP BY ALL)
SELECT r.*, coalesce(o.n, 0) AS concurrent_batches, coalesce(o.elsewhere, 0) AS other_store_batches, m.depth AS most_at_once
FROM runs r JOIN most m USING (shopper_id, batch_id) LEFT JOIN others o USING (shopper_id, batch_id)
