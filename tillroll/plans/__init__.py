"""Jobs: each function takes a session and the folder holding the input tables and
returns the lazily planned result of one analysis over the whole tables."""
