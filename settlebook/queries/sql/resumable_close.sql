-- uses: order_import_ca
SELECT *, if(dense_rank() OVER (ORDER BY month_key) <= count(DISTINCT month_key) OVER () // 2, 1, 2) AS run_no
FROM order_import_ca
