"""DataFrame transformations. Each documents its input and output grain."""
