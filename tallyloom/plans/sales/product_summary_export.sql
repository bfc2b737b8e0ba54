-- Lines and total of each product that was sold.
SELECT product_id, count(*) AS line_count,
       coalesce(sum(quantity * price) FILTER (WHERE NOT isnan(price)), 0) AS total, product_name
FROM (SELECT DISTINCT * FROM line_items)
JOIN products USING (product_id)
GROUP BY product_id, product_name
