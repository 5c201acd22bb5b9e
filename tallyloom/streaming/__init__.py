"""Structured Streaming jobs over the raw feeds: landing, de-duplication, upsert into a typed
current table, load monitoring and daily revenue with a lateness limit. Every job keeps its
progress in a checkpoint folder, so a stopped job resumes where it stopped."""
