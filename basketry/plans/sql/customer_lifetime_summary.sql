WITH o AS (SELECT DISTINCT * FROM shop_orders),
     l AS (SELECT DISTINCT * FROM shop_order_lines),
     r AS (SELECT DISTINCT * FROM shop_refunds),
     oc AS (
       SELECT customer_id, COUNT(DISTINCT order_id) AS orders,
              COUNT(DISTINCT order_id) FILTER (WHERE status = 'completed') AS completed,
              MIN(ordered_at) FILTER (WHERE status = 'completed') AS first_at,
              MAX(ordered_at) FILTER (WHERE status = 'completed') AS last_at
       FROM o GROUP BY 1),
     sl AS (
       SELECT o.customer_id, l.order_item_id, l.product_id,
              l.quantity * l.unit_price * (1 - l.discount_pct) AS rev
       FROM l JOIN o USING (order_id) WHERE o.status = 'completed'),
     rev AS (SELECT customer_id, SUM(rev) AS revenue, COUNT(DISTINCT product_id) AS products FROM sl GROUP BY 1),
     ref AS (SELECT sl.customer_id, SUM(r.refunded_amount) AS refunds FROM sl JOIN r USING (order_item_id) GROUP BY 1)
SELECT oc.customer_id, orders::BIGINT AS orders, completed::BIGINT AS completed_orders,
       first_at AS first_purchase_at, last_at AS last_purchase_at,
       CAST(COALESCE(revenue, 0) AS DECIMAL(38, 6)) AS revenue,
       CAST(COALESCE(refunds, 0) AS DECIMAL(38, 2)) AS refunds,
       CAST(COALESCE(revenue, 0) - COALESCE(refunds, 0) AS DECIMAL(38, 6)) AS net_revenue,
       COALESCE(products, 0)::BIGINT AS products
FROM oc LEFT JOIN rev USING (customer_id) LEFT JOIN ref USING (customer_id)
