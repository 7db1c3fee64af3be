-- uses: delivery_lines, current_prices
SELECT l.*, coalesce(own.purchase, general.purchase) AS list_rate,
       coalesce(own.retail, general.retail) AS list_retail_rate
FROM delivery_lines l
LEFT JOIN current_prices own ON own.item_code = l.item_code AND own.customer_name = l.customer_name
LEFT JOIN current_prices general ON general.item_code = l.item_code AND general.customer_name IS NULL
