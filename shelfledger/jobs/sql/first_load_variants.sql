-- uses: csv_records, first_load_products
SELECT r.seq, cell[list_position(header, 'alias')] AS alias, cell[list_position(header, 'barcode')] AS barcode,
       cell[list_position(header, 'erpId')] AS erp_id,
       try_cast(amounts[list_position(header, 'mrp')] AS DECIMAL(18, 6)) AS mrp,
       try_cast(amounts[list_position(header, 'selling_price')] AS DECIMAL(18, 6)) AS selling_price,
       try_cast(counts[list_position(header, 'max_qty')] AS BIGINT) AS max_qty,
       try_cast(counts[list_position(header, 'bundle_quantity')] AS BIGINT) AS bundle_qty,
       cell[list_position(header, 'picking_category')] AS picking_category, p.product_id,
       if(p.product_id IS NULL, 'no_product', 'created') AS status
FROM (SELECT *, [regexp_extract(c, '^ *(-?\d+(\.\d+)?)', 1) FOR c IN cell] AS amounts,
                [regexp_extract(c, '^ *(-?\d+)', 1) FOR c IN cell] AS counts
      FROM csv_records WHERE file_kind = 'new_variants') r
LEFT JOIN first_load_products p ON p.erp_id = cell[list_position(header, 'alias')]
