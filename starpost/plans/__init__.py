"""Whole jobs: each function takes a session and the folder holding the input
tables, runs the job (writing any files it must write under the session's
checkpoint folder) and returns the result as a DataFrame."""
