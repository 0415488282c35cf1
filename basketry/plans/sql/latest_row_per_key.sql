WITH c AS (SELECT DISTINCT * FROM shop_customers),
     r AS (
       SELECT *,
              ROW_NUMBER() OVER (PARTITION BY customer_id
                                 ORDER BY registered_at DESC NULLS LAST, city ASC NULLS FIRST,
                                          acquisition_channel ASC NULLS FIRST) AS rn,
              COUNT(*) OVER (PARTITION BY customer_id) AS versions
       FROM c)
SELECT customer_id, registered_at, city, acquisition_channel, versions::BIGINT AS versions
FROM r WHERE rn = 1
