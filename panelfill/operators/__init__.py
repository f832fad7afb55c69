"""DataFrame -> DataFrame operators of the gap-filling pipeline."""
