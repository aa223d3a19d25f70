-- Weighted keyword topics per stored YouTube row (generated from the topic lexicon).
WITH t AS (
  SELECT id, external_id, lower(coalesce(json_extract_string(payload, '$.snippet.title'), '') || ' '
                               || coalesce(json_extract_string(payload, '$.snippet.description'), '')) AS txt,
         json_extract_string(payload, '$.snippet.title') AS title,
         json_extract_string(payload, '$.snippet.description') AS description,
         json_extract_string(payload, '$.snippet.categoryId') AS category_id,
         json_extract_string(payload, '$.snippet.defaultAudioLanguage') AS audio
  FROM raw_content WHERE source = 'youtube'),
s AS (
  SELECT *,
    (CASE WHEN contains(txt, 'ai') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'artificial intelligence') THEN 4 ELSE 0 END + CASE WHEN contains(txt, 'machine learning') THEN 4 ELSE 0 END + CASE WHEN contains(txt, 'neural') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'deep learning') THEN 4 ELSE 0 END + CASE WHEN contains(txt, 'ml model') THEN 4 ELSE 0 END + CASE WHEN contains(txt, 'chatgpt') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'openai') THEN 1 ELSE 0 END) AS s0,
    (CASE WHEN contains(txt, 'machine learning') THEN 4 ELSE 0 END + CASE WHEN contains(txt, 'ml') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'neural network') THEN 4 ELSE 0 END + CASE WHEN contains(txt, 'deep learning') THEN 4 ELSE 0 END + CASE WHEN contains(txt, 'tensorflow') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'pytorch') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'scikit') THEN 1 ELSE 0 END) AS s1,
    (CASE WHEN contains(txt, 'n8n') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'n8n.io') THEN 1 ELSE 0 END) AS s2,
    (CASE WHEN contains(txt, 'workflow automation') THEN 4 ELSE 0 END + CASE WHEN contains(txt, 'automated workflow') THEN 4 ELSE 0 END + CASE WHEN contains(txt, 'workflow builder') THEN 4 ELSE 0 END + CASE WHEN contains(txt, 'process automation') THEN 4 ELSE 0 END) AS s3,
    (CASE WHEN contains(txt, 'automation') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'automate') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'automated') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'script') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'bot') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'zapier') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'ifttt') THEN 1 ELSE 0 END) AS s4,
    (CASE WHEN contains(txt, 'no code') THEN 4 ELSE 0 END + CASE WHEN contains(txt, 'low code') THEN 4 ELSE 0 END + CASE WHEN contains(txt, 'nocode') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'lowcode') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'visual programming') THEN 4 ELSE 0 END + CASE WHEN contains(txt, 'drag and drop') THEN 6 ELSE 0 END) AS s5,
    (CASE WHEN contains(txt, 'python') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'javascript') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'java') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'code') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'coding') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'programming') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'developer') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'development') THEN 1 ELSE 0 END) AS s6,
    (CASE WHEN contains(txt, 'software') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'development') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'app') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'application') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'framework') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'library') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'package') THEN 1 ELSE 0 END) AS s7,
    (CASE WHEN contains(txt, 'api') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'rest') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'graphql') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'webhook') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'integration') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'endpoint') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'microservice') THEN 1 ELSE 0 END) AS s8,
    (CASE WHEN contains(txt, 'productivity') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'tools') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'efficiency') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'optimization') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'workflow') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'task management') THEN 4 ELSE 0 END) AS s9,
    (CASE WHEN contains(txt, 'workflow') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'optimization') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'efficiency') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'process improvement') THEN 4 ELSE 0 END + CASE WHEN contains(txt, 'streamline') THEN 1 ELSE 0 END) AS s10,
    (CASE WHEN contains(txt, 'tools') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'software tools') THEN 4 ELSE 0 END + CASE WHEN contains(txt, 'tech tools') THEN 4 ELSE 0 END + CASE WHEN contains(txt, 'utilities') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'applications') THEN 1 ELSE 0 END) AS s11,
    (CASE WHEN contains(txt, 'cloud') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'aws') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'azure') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'gcp') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'serverless') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'docker') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'kubernetes') THEN 1 ELSE 0 END) AS s12,
    (CASE WHEN contains(txt, 'data') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'analytics') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'visualization') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'pandas') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'analysis') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'dashboard') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'metrics') THEN 1 ELSE 0 END) AS s13,
    (CASE WHEN contains(txt, 'database') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'sql') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'nosql') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'postgres') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'mongodb') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'mysql') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'sqlite') THEN 1 ELSE 0 END) AS s14,
    (CASE WHEN contains(txt, 'devops') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'ci/cd') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'jenkins') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'github actions') THEN 4 ELSE 0 END + CASE WHEN contains(txt, 'deployment') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'infrastructure') THEN 1 ELSE 0 END) AS s15,
    (CASE WHEN contains(txt, 'notion') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'notion.so') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'notion app') THEN 4 ELSE 0 END + CASE WHEN contains(txt, 'notion workspace') THEN 4 ELSE 0 END) AS s16,
    (CASE WHEN contains(txt, 'productivity') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'gtd') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'time management') THEN 4 ELSE 0 END + CASE WHEN contains(txt, 'organization') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'planning') THEN 1 ELSE 0 END) AS s17,
    (CASE WHEN contains(txt, 'mental health') THEN 4 ELSE 0 END + CASE WHEN contains(txt, 'wellness') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'mindfulness') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'stress') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'anxiety') THEN 1 ELSE 0 END) AS s18,
    (CASE WHEN contains(txt, 'adhd') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'attention deficit') THEN 4 ELSE 0 END + CASE WHEN contains(txt, 'focus') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'concentration') THEN 1 ELSE 0 END + CASE WHEN contains(txt, 'executive function') THEN 4 ELSE 0 END) AS s19
  FROM t),
k AS (
  SELECT *, list_sort(list_filter([{'neg': -s0, 'ord': 0, 'topic': 'Artificial Intelligence'}, {'neg': -s1, 'ord': 1, 'topic': 'Machine Learning'}, {'neg': -s2, 'ord': 2, 'topic': 'N8N'}, {'neg': -s3, 'ord': 3, 'topic': 'Workflow Automation'}, {'neg': -s4, 'ord': 4, 'topic': 'Automation'}, {'neg': -s5, 'ord': 5, 'topic': 'No Code'}, {'neg': -s6, 'ord': 6, 'topic': 'Programming'}, {'neg': -s7, 'ord': 7, 'topic': 'Software Development'}, {'neg': -s8, 'ord': 8, 'topic': 'API Development'}, {'neg': -s9, 'ord': 9, 'topic': 'Tech Productivity'}, {'neg': -s10, 'ord': 10, 'topic': 'Workflow Optimization'}, {'neg': -s11, 'ord': 11, 'topic': 'Tech Tools'}, {'neg': -s12, 'ord': 12, 'topic': 'Cloud Computing'}, {'neg': -s13, 'ord': 13, 'topic': 'Data Science'}, {'neg': -s14, 'ord': 14, 'topic': 'Database'}, {'neg': -s15, 'ord': 15, 'topic': 'DevOps'}, {'neg': -s16, 'ord': 16, 'topic': 'Notion'}, {'neg': -s17, 'ord': 17, 'topic': 'Productivity'}, {'neg': -s18, 'ord': 18, 'topic': 'Mental Health'}, {'neg': -s19, 'ord': 19, 'topic': 'ADHD'}], lambda e: e.neg <= -1)) AS ranked FROM s)
SELECT id, external_id, list_transform(ranked, lambda e: e.topic) AS topics,
       CAST(coalesce(-ranked[1].neg, 0) AS INTEGER) AS top_score
FROM k
