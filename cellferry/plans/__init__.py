"""Migration planning: copy options, task ranges, and load and duration estimates."""
