"""DuckDB SQL for the queries over delivered files."""

UNPACKED_FILES = r"""
    SELECT folder || '/' || file_name AS file_path, octet_length(file_bytes) AS size_bytes,
           IF(try(decode(file_bytes)) IS NULL, 'latin-1', 'utf-8') AS encoding
    FROM delivered_file
    WHERE len([step FOR step IN string_split(file_path, '/')
               IF step IN ('', '.', '..') OR strlen(step) > 255 OR regexp_matches(step, '[\x00\\]')]) = 0"""
