-- uses: best_records
SELECT * FROM best_records
