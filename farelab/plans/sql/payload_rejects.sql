SELECT path,
    CASE WHEN json_valid(content) AND json_type(content) = 'OBJECT'
              AND regexp_matches(content, '^\s*\{[\s\S]*\}\s*$') THEN 'error' ELSE 'corrupt' END AS reason,
    CASE WHEN json_valid(content) AND json_type(content) = 'OBJECT'
              AND regexp_matches(content, '^\s*\{[\s\S]*\}\s*$')
         THEN json_extract_string(content, '$.error') END AS error_message
FROM search_files
WHERE NOT (json_valid(content) AND json_type(content) = 'OBJECT' AND regexp_matches(content, '^\s*\{[\s\S]*\}\s*$'))
   OR coalesce(json_type(content, '$.error'), 'NULL') <> 'NULL'
