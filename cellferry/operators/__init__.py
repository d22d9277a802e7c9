"""Reusable DataFrame transformations. Table writes are handled by the jobs."""
