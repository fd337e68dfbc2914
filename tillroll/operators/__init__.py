"""Building blocks: DataFrame-to-DataFrame steps that the jobs compose."""
