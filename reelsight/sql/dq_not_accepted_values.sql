-- Forbidden sources present in the raw table.
SELECT DISTINCT source AS value_field FROM raw_content WHERE source IN ('reddit', 'x')
