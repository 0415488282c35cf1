WITH o AS (SELECT DISTINCT * FROM shop_orders),
     l AS (SELECT DISTINCT * FROM shop_order_lines),
     r AS (SELECT DISTINCT * FROM shop_refunds),
     rev AS (
       SELECT date_trunc('month', o.ordered_at AT TIME ZONE 'UTC')::DATE AS month,
              SUM(l.quantity * l.unit_price * (1 - l.discount_pct)) AS rev
       FROM o JOIN l USING (order_id) WHERE o.status = 'completed' GROUP BY 1),
     ref AS (
       SELECT date_trunc('month', returned_at AT TIME ZONE 'UTC')::DATE AS month, SUM(refunded_amount) AS ref
       FROM r GROUP BY 1)
SELECT COALESCE(rev.month, ref.month) AS month,
       CAST(ROUND(COALESCE(rev.rev, 0), 2) AS DECIMAL(38, 2)) AS revenue,
       CAST(COALESCE(ref.ref, 0) AS DECIMAL(38, 2)) AS refunds,
       CAST(ROUND(COALESCE(rev.rev, 0) - COALESCE(ref.ref, 0), 2) AS DECIMAL(38, 2)) AS net
FROM rev FULL JOIN ref ON rev.month = ref.month
ORDER BY 1
