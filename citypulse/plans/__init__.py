"""Jobs: per-query DataFrame builders over an input folder, and the stage jobs."""
