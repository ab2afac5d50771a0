"""Jobs that refresh stored tables when funding summaries are re-fetched."""
