"""Rating models. Parameters are stored as distributed DataFrames, never on a single machine."""
