WITH c AS (SELECT DISTINCT * FROM shop_customers),
     o AS (SELECT DISTINCT * FROM shop_orders),
     reg AS (
       SELECT customer_id, registered_at AS registered, acquisition_channel AS channel
       FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id
                                          ORDER BY registered_at, acquisition_channel NULLS FIRST) AS rn
             FROM c WHERE registered_at IS NOT NULL)
       WHERE rn = 1),
     f AS (SELECT customer_id, MIN(ordered_at) AS first FROM o WHERE status = 'completed' GROUP BY 1),
     j AS (
       SELECT reg.channel, f.first,
              (epoch_us(f.first) - epoch_us(reg.registered))::DOUBLE / 86400000000.0::DOUBLE AS gap
       FROM reg LEFT JOIN f USING (customer_id)),
     a AS (SELECT channel, COUNT(*)::HUGEINT AS customers, COUNT(first)::HUGEINT AS buyers, AVG(gap) AS mean
           FROM j GROUP BY 1)
SELECT channel, customers::BIGINT AS customers, buyers::BIGINT AS buyers,
       CAST(CAST((2000 * buyers + customers) // (2 * customers) AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(38, 1))
         AS conversion_pct,
       mean AS mean_days_to_first
FROM a
