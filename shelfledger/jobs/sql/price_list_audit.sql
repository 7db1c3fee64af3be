-- uses: current_prices
WITH effective AS (
    SELECT k.item_code, k.customer_name, coalesce(own.purchase, general.purchase) AS list_rate,
           coalesce(own.retail, general.retail) AS list_retail_rate,
           try_cast(regexp_extract(k.item_code, '- *(\d{1,12}(\.\d+)?) *$', 1) AS DECIMAL(18, 6)) AS mrp
    FROM (SELECT item_code, customer_name FROM price_list
          UNION
          SELECT item_code, NULL FROM item_master WHERE has_variants <> 1) k
    LEFT JOIN current_prices own ON own.item_code = k.item_code AND own.customer_name = k.customer_name
    LEFT JOIN current_prices general ON general.item_code = k.item_code AND general.customer_name IS NULL
)
SELECT item_code, customer_name,
       unnest(if(item_code NOT IN (SELECT item_code FROM item_master), ['unknown_item'], [])
              || if(list_rate IS NULL, ['no_purchase_price'], [])
              || if(list_retail_rate IS NULL, ['no_retail_price'], [])
              || if(list_rate <= 0 OR list_retail_rate <= 0, ['not_positive'], [])
              || if(list_rate > list_retail_rate, ['purchase_above_retail'], [])
              || if(list_retail_rate > mrp, ['retail_above_mrp'], [])) AS problem,
       list_rate, list_retail_rate
FROM effective
