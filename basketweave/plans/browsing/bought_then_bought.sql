SELECT a.ss_item_sk AS first_pid, b.ss_item_sk AS later_pid, count(DISTINCT ss_customer_sk) AS customers
FROM store_sales a JOIN store_sales b USING (ss_customer_sk)
WHERE b.ss_sold_ts::DATE - a.ss_sold_ts::DATE BETWEEN 1 AND 14 AND first_pid IS NOT NULL AND later_pid IS NOT NULL
GROUP BY first_pid, later_pid HAVING customers >= 5
