-- uses: reconcile_catalog
SELECT item_type, item_id, table_name, level FROM reconcile_catalog
