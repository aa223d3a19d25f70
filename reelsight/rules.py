"""Rule sets and thresholds, as data.

Every job takes these as defaults and accepts its own lists instead.  The
values below must stay as they are for results to agree with the stored
verdicts and trend labels already in the data.
"""

from __future__ import annotations

# Stop words of the English fallback detector: a text is English when one of
# its lower-cased white-space tokens is one of these (punctuation kept).
ENGLISH_STOP_WORDS = ("the", "and", "or", "is", "are", "was", "were", "to", "in", "on", "at")

# Topic lexicon, in tie-break order.  A keyword is found by substring search in
# the lower-cased text; one word weighs 1, a phrase 2 x its word count.
TOPIC_LEXICON = (
    ("Artificial Intelligence", ("ai", "artificial intelligence", "machine learning", "neural", "deep learning", "ml model", "chatgpt", "openai")),
    ("Machine Learning", ("machine learning", "ml", "neural network", "deep learning", "tensorflow", "pytorch", "scikit")),
    ("N8N", ("n8n", "n8n.io")),
    ("Workflow Automation", ("workflow automation", "automated workflow", "workflow builder", "process automation")),
    ("Automation", ("automation", "automate", "automated", "script", "bot", "zapier", "ifttt")),
    ("No Code", ("no code", "low code", "nocode", "lowcode", "visual programming", "drag and drop")),
    ("Programming", ("python", "javascript", "java", "code", "coding", "programming", "developer", "development")),
    ("Software Development", ("software", "development", "app", "application", "framework", "library", "package")),
    ("API Development", ("api", "rest", "graphql", "webhook", "integration", "endpoint", "microservice")),
    ("Tech Productivity", ("productivity", "tools", "efficiency", "optimization", "workflow", "task management")),
    ("Workflow Optimization", ("workflow", "optimization", "efficiency", "process improvement", "streamline")),
    ("Tech Tools", ("tools", "software tools", "tech tools", "utilities", "applications")),
    ("Cloud Computing", ("cloud", "aws", "azure", "gcp", "serverless", "docker", "kubernetes")),
    ("Data Science", ("data", "analytics", "visualization", "pandas", "analysis", "dashboard", "metrics")),
    ("Database", ("database", "sql", "nosql", "postgres", "mongodb", "mysql", "sqlite")),
    ("DevOps", ("devops", "ci/cd", "jenkins", "github actions", "deployment", "infrastructure")),
    ("Notion", ("notion", "notion.so", "notion app", "notion workspace")),
    ("Productivity", ("productivity", "gtd", "time management", "organization", "planning")),
    ("Mental Health", ("mental health", "wellness", "mindfulness", "stress", "anxiety")),
    ("ADHD", ("adhd", "attention deficit", "focus", "concentration", "executive function")),
)

# Topics of which a relevant video needs at least one.
REQUIRED_TOPICS = (
    "Notion", "N8N", "Workflow Automation", "AI", "Artificial Intelligence", "Machine Learning",
    "Automation", "Tech Productivity", "No Code", "Programming", "Tech Tools", "Workflow Optimization",
    "Software Development", "Cloud Computing", "Productivity",
)

# Video category ids and names.
CATEGORY_NAMES = {
    "1": "Film & Animation", "2": "Autos & Vehicles", "10": "Music", "15": "Pets & Animals",
    "17": "Sports", "18": "Short Movies", "19": "Travel & Events", "20": "Gaming",
    "21": "Videoblogging", "22": "People & Blogs", "23": "Comedy", "24": "Entertainment",
    "25": "News & Politics", "26": "Howto & Style", "27": "Education", "28": "Science & Technology",
    "29": "Nonprofits & Activism", "30": "Movies", "31": "Anime/Animation", "32": "Action/Adventure",
    "33": "Classics", "34": "Documentary", "35": "Drama", "36": "Family", "37": "Foreign",
    "38": "Horror", "39": "Sci-Fi/Fantasy", "40": "Thriller", "41": "Shorts", "42": "Shows",
    "43": "Trailers",
}

# Category names a relevant video may have, and names that always reject.
ALLOWED_CATEGORIES = (
    "Film & Animation", "Gaming", "People & Blogs", "Entertainment", "News & Politics",
    "Howto & Style", "Education", "Science & Technology",
)
DENIED_CATEGORIES = (
    "Autos & Vehicles", "Music", "Pets & Animals", "Sports", "Travel & Events", "Comedy", "Movies",
    "Anime/Animation", "Action/Adventure", "Classics", "Documentary", "Drama", "Family", "Foreign",
    "Horror", "Sci-Fi/Fantasy", "Thriller", "Shows", "Trailers",
)

ALLOWED_LANGUAGES = ("en",)

# Tags that mark a Short (case-sensitive).
SHORTS_TAGS = ("shorts", "shortsfeed", "youtubeshorts", "shortsvideo")

# Title word lists of the feature mart.  Only the pronoun list is case-sensitive.
PRONOUN_WORDS = ("you", "your", "we", "our")
EMOTIONAL_WORDS = ("best", "top", "ultimate", "amazing", "incredible", "unbelievable", "shocking", "crazy", "insane", "epic", "must-see")
NEGATIVE_WORDS = ("no", "never", "don't", "not", "nothing", "worst", "avoid", "stop", "fail", "mistake", "scam")
URGENCY_WORDS = ("now", "today", "urgent", "before it's gone", "limited", "hurry", "soon", "instant")
CLICKBAIT_PHRASES = ("secret", "revealed", "you won't believe", "the truth about")

# Trend floors: minimum views per hour by age bucket, and minimum total views,
# for Shorts and for regular videos.
VELOCITY_FLOORS = {
    True: {"0_24h": 1000, "24_72h": 500, "3_7d": 200, "7d_plus": 100},
    False: {"0_24h": 200, "24_72h": 100, "3_7d": 50, "7d_plus": 25},
}
VIEW_FLOORS = {True: 1000, False: 3000}
CATEGORY_PERCENTILE_FLOOR = 0.90
CHANNEL_PERCENTILE_FLOOR = 0.95
TRENDING_MIN_RATIO = 0.01

# Default labels of the zero-shot topic classifier and its threshold.
CLASSIFIER_LABELS = (
    "Artificial Intelligence", "Machine Learning", "Programming", "Automation", "N8N", "No Code",
    "Tech Productivity", "Cloud Computing", "Data Science", "Software Development",
)
CLASSIFIER_THRESHOLD = 0.3
