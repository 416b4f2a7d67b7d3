-- uses: item_list
SELECT *,
       row_number() OVER (
           ORDER BY item_type NULLS FIRST,
                    if(regexp_full_match(item_id, '[0-9]+'), try_cast(item_id AS HUGEINT), NULL)
                        NULLS LAST,
                    item_id NULLS FIRST) - 1 AS position
FROM item_list
