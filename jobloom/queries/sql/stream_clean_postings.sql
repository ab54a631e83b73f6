FROM {{clean_postings}}
