"""Table-level jobs: each takes a session and a folder of input tables and returns a DataFrame.

These are the entry points a scheduler or a notebook calls. Each reads the tables it needs from
the folder, builds its plan from the operators and returns it without collecting anything.
"""
