-- uses: record_table
SELECT * FROM record_table
