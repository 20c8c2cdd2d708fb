"""Input readers and the tables that store job results."""
