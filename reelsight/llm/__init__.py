"""Text-corpus preparation for language-model training: scoring, filtering,
deduplication, mixing, chat formatting and tokenisation of document tables."""
