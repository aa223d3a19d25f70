-- Videos and views per lexicon topic and UTC publish day (first write per key).
WITH first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY external_id ORDER BY id) AS rn
                              FROM raw_content WHERE source = 'youtube') WHERE rn = 1),
kt AS (SELECT kt.* FROM (@keyword_topics@) kt JOIN first USING (id)),
stg AS (SELECT video_id, CAST(timezone('UTC', published_at) AS DATE) AS day, view_count FROM (@stage_videos@)
        WHERE published_at IS NOT NULL),
x AS (SELECT DISTINCT stg.video_id, stg.day, stg.view_count, unnest(kt.topics) AS topic
      FROM stg JOIN kt ON kt.external_id = stg.video_id)
SELECT topic, day, count(*) AS videos, CAST(sum(view_count) AS BIGINT) AS views FROM x GROUP BY 1, 2
