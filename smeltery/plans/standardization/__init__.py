"""Label, contact and location standardization, and entity resolution for companies and people."""
