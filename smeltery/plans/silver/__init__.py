"""Bronze-to-silver processing: a single job configured by each source's rules."""
