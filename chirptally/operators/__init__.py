"""DataFrame-to-DataFrame analyses, shared by the batch queries and the streaming jobs."""
