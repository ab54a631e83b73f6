"""Machine learning jobs trained on stored postings to infer what the manually maintained rules cannot."""
