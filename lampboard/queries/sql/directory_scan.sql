WITH pages AS (
    SELECT page_no,
           CASE WHEN NOT json_valid(content) THEN '[]'
                WHEN json_type(content) <> 'ARRAY' THEN '[]'
                ELSE content END AS content
    FROM directory_pages
)
SELECT page_no, element.key::BIGINT AS pos, element.value ->> 'url' AS url,
       contains(element.value ->> 'url', '//tables.example') AS selected
FROM pages, json_each(content) AS element
WHERE element.type = 'OBJECT' AND json_type(element.value, 'url') = 'VARCHAR'
