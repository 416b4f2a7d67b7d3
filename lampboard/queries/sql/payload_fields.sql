WITH objects AS (
    SELECT DISTINCT url, row_ord, payload
    FROM remote_rows
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
), members AS (
    SELECT url, row_ord, member.key,
           if(member.type IN ('VARCHAR', 'BIGINT', 'UBIGINT'),
              nullif(member.value ->> '$', ''), NULL) AS text
    FROM objects, json_each(payload) AS member
    QUALIFY row_number() OVER (PARTITION BY url, row_ord, member.key ORDER BY member.id DESC) = 1
)
SELECT url, row_ord,
       max(text) FILTER (key = 'bmsid') AS bmsid,
       max(text) FILTER (key = 'md5') AS md5,
       max(text) FILTER (key = 'org_md5') AS org_md5,
       max(text) FILTER (key = 'level') AS level,
       max(text) FILTER (key = 'title') AS title
FROM objects LEFT JOIN members USING (url, row_ord)
GROUP BY url, row_ord
