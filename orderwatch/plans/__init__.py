"""Jobs of the study, each a function of (spark, source folder) returning a DataFrame."""
