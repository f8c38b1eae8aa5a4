"""Preparing text for language-model training, as Spark jobs."""
