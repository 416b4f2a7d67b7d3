SELECT src_ord, name,
       CASE WHEN regexp_matches(path, '^((?i:https?):|[A-Za-z][A-Za-z0-9+.-]*://)') THEN path
            WHEN path <> '' THEN coalesce(nullif(list_reduce(
                string_split(if(path LIKE '/%', path, '/data/tables/' || path), '/'),
                lambda walked, segment:
                    CASE WHEN segment IN ('', '.') THEN walked
                         WHEN segment = '..' THEN regexp_replace(walked, '/[^/]*$', '')
                         ELSE walked || '/' || segment END,
                ''), ''), '/')
       END AS resolved_path,
       coalesce(lower(path) LIKE 'http:%' OR lower(path) LIKE 'https:%', false) AS is_url,
       coalesce(lower(is_dan) IN ('1', 'true'), false) AS is_dan
FROM table_manifest
