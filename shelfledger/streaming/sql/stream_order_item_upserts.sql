-- uses: order_lines
SELECT order_id, product_id, arg_max(store, seq) AS store, arg_max(quantity, seq) AS requested_quantity,
       max(seq) AS last_seq, count(*) AS versions
FROM order_lines
GROUP BY ALL
