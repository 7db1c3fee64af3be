SELECT seq, alias AS erp_id, alias_name AS name, '' AS description,
       CASE WHEN cat_2 IS NULL THEN [] WHEN cat_3 IS NULL THEN [cat_2] ELSE [cat_2, cat_3] END AS categories,
       brands AS brand
FROM catalog_sources
WHERE source_table = 'alias_info' AND alias IS NOT NULL AND alias_name IS NOT NULL
