"""Ready-made jobs, each a function of a session and a folder of raw feed tables."""
