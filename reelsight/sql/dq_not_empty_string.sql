-- Search terms that are empty after trimming spaces.
SELECT term_ord, term FROM search_terms WHERE trim(term, ' ') = ''
