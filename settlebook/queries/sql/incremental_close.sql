-- uses: order_details_us
SELECT * FROM order_details_us
