-- The newest purchase and retail price per item and customer.
SELECT item_code, customer_name,
       arg_max(rate, price_id) FILTER (list_name = 'Franchisee Purchase Price') AS purchase,
       arg_max(rate, price_id) FILTER (list_name = 'Retail Sale Price') AS retail
FROM price_list
GROUP BY ALL
