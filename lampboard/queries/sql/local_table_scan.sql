WITH records AS (
    SELECT path, row_ord, [regexp_replace(header, '^\x{FEFF}', ''), line] AS texts FROM local_lines
), split AS (
    SELECT path, row_ord,
           [[nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
             FOR field IN regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^",]*)', 1)]
            FOR record IN texts] AS cells
    FROM records
    WHERE list_bool_and([record <> ''
                         AND regexp_full_match(',' || record, '(,("([^"]|"")*"|[^",\r\n]*))+')
                         FOR record IN texts])
)
SELECT path, row_ord,
       if(cells[2][list_position(cells[1], 'item_type')] IN ('bms', 'course'),
          cells[2][list_position(cells[1], 'item_type')], NULL) AS item_type,
       cells[2][list_position(cells[1], 'item_id')] AS item_id,
       cells[2][list_position(cells[1], 'item_hash')] AS item_hash,
       cells[2][list_position(cells[1], 'level')] AS level,
       cells[2][list_position(cells[1], 'title')] AS title
FROM split
WHERE len(cells[2]) <= len(cells[1])
