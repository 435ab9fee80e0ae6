"""Job postings, their skills and their employers."""
