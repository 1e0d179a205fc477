"""DataFrame -> DataFrame operators of the hazard pipeline."""
