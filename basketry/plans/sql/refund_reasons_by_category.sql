WITH r AS (SELECT DISTINCT * FROM shop_refunds),
     l AS (SELECT DISTINCT * FROM shop_order_lines),
     p AS (SELECT DISTINCT * FROM shop_products),
     a AS (
       SELECT p.category, r.reason, COUNT(*)::HUGEINT AS n, SUM(r.refunded_amount) AS amt
       FROM r JOIN l USING (order_item_id) JOIN p USING (product_id)
       GROUP BY 1, 2),
     u AS (SELECT *, SUM(n) OVER (PARTITION BY category) AS tot FROM a)
SELECT category, reason, n::BIGINT AS refunds, CAST(amt AS DECIMAL(38, 2)) AS refunded_amount,
       CAST(CAST((2000 * n + tot) // (2 * tot) AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(38, 1)) AS refund_share_pct
FROM u
