-- MD5 key of source, video id and view count per snapshot.
SELECT id, md5(coalesce(source, '_dbt_utils_surrogate_key_null_') || '-'
               || coalesce(external_id, '_dbt_utils_surrogate_key_null_') || '-'
               || coalesce(CAST(view_count AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS surrogate_key
FROM raw_metrics_snapshots
