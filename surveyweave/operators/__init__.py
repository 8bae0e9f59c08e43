"""DataFrame -> DataFrame operators of the survey pipeline."""
