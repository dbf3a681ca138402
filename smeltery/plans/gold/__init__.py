"""The department mart and the management reports derived from it."""
