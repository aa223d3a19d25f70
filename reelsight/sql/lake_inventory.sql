-- Objects under raw/youtube/ (recursive listing).
SELECT key, size, last_modified, false AS is_prefix FROM lake_objects WHERE starts_with(key, 'raw/youtube/')
