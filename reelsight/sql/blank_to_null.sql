-- Channel seeds with empty strings as NULL.
SELECT nullif(channel_handle, '') AS channel_handle, nullif(channel_name, '') AS channel_name,
       nullif(description, '') AS description
FROM channel_seeds
