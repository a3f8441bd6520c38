"""Analyses as pure DataFrame-to-DataFrame functions, usable with ``df.transform``."""
