-- uses: csv_records, current_prices
WITH customers AS (
    SELECT cell[1] AS name, cell[2] AS abbreviation FROM csv_records WHERE file_kind = 'customers'
    QUALIFY seq = max(seq) OVER (PARTITION BY name)
), notes AS (
    SELECT r.seq, r.cell[1] AS customer_name, c.abbreviation, -r.number[2]::DECIMAL(18, 6) AS tcs,
           -coalesce(own.purchase, general.purchase) AS grand_total, -coalesce(own.retail, general.retail) AS retail,
           grand_total::DECIMAL(27, 6) + tcs AS total
    FROM csv_records r
    LEFT JOIN customers c ON c.name = r.cell[1]
    LEFT JOIN current_prices own ON own.item_code = 'TAX-ADJ' AND own.customer_name = r.cell[1]
    LEFT JOIN current_prices general ON general.item_code = 'TAX-ADJ' AND general.customer_name IS NULL
    WHERE r.file_kind = 'tax_amounts' AND r.cell[1] IS NOT NULL AND r.number[2] IS NOT NULL
)
SELECT seq, customer_name, 'TCS reversal FY24 ' || abbreviation AS print_note_reference, tcs, grand_total,
       total AS grand_total_new,
       (round(total) - if(abs(total % 2) = 0.5, sign(total), 0))::BIGINT AS rounded_grand_total,
       retail::DECIMAL(27, 6) + tcs AS retail_grand_total
FROM notes
