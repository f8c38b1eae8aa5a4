"""Column functions: validity checks, hash formats and distances, path normalisation."""
