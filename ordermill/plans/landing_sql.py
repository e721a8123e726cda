"""DuckDB SQL stating the landing catalogue jobs, over a view `landed_files`."""

from __future__ import annotations

_NAME = "regexp_extract(path, '[^/]*$')"
_MEMBER = "regexp_extract(path, '[^!]*$')"

DISCOVER_LANDED_FILES_SQL = f"""
SELECT file_id, path, {_NAME} AS file_name,
       CASE WHEN lower({_NAME}) LIKE '%.csv' OR lower({_NAME}) LIKE '%.xlsx' THEN 'data'
            ELSE 'archive' END AS kind
FROM landed_files
WHERE member_of IS NULL
  AND (lower({_NAME}) LIKE '%.csv' OR lower({_NAME}) LIKE '%.xlsx'
       OR lower({_NAME}) LIKE '%.zip' OR lower({_NAME}) LIKE '%.rar')
"""
ARCHIVE_MEMBERS_SQL = f"""
SELECT member_of AS archive, {_MEMBER} AS member_name, file_id,
       lower({_MEMBER}) LIKE '%.csv' OR lower({_MEMBER}) LIKE '%.xlsx' AS is_data
FROM landed_files WHERE member_of IS NOT NULL
"""
NORMALIZE_HEADERS_SQL = """
SELECT file_id, CAST(position AS INTEGER) AS position, raw_name,
       replace(replace(lower(regexp_replace(raw_name, '^\\s+|\\s+$', '', 'g')), ' ', '_'),
               '-', '_') AS column_name
FROM (SELECT file_id, unnest(string_split(header, '|')) AS raw_name,
             unnest(range(1, len(string_split(header, '|')) + 1)) AS position
      FROM landed_files WHERE header IS NOT NULL)
"""
UNREADABLE_FILES_SQL = f"""
SELECT path, CASE WHEN lower(path) LIKE '%.rar' THEN 'unsupported'
                  WHEN lower(path) LIKE '%.zip' THEN 'corrupt'
                  ELSE 'empty' END AS reason
FROM landed_files
WHERE (member_of IS NULL AND lower(path) LIKE '%.rar')
   OR (member_of IS NULL AND lower(path) LIKE '%\\_broken.zip' ESCAPE '\\')
   OR ((lower({_MEMBER}) LIKE '%.csv' OR lower({_MEMBER}) LIKE '%.xlsx') AND size_bytes = 0)
"""
