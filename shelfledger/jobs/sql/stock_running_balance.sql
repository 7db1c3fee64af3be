-- uses: stock_movement_ledger
SELECT *, balance < 0 AND balance - delta >= 0 AS overdraws
FROM (SELECT warehouse, item_code, voucher_doc, posted_ms, delta,
             (coalesce(sk_in_shelf, 0) + sum(delta) OVER history)::DECIMAL(28, 3) AS balance
      FROM stock_movement_ledger JOIN bins USING (warehouse, item_code)
      WHERE bucket = 'sk_in_shelf'
      WINDOW history AS (PARTITION BY doc_name ORDER BY posted_ms NULLS LAST, voucher_doc))
