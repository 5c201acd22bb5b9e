SELECT customer_name, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM dim_customer GROUP BY customer_name HAVING count(DISTINCT customer_id) >= 2
