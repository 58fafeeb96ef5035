"""DataFrame-to-DataFrame transforms, grouped by subject.

Every function takes and returns DataFrames (or Columns) and only builds a
plan; nothing here collects data or runs an action, except the iterative
graph algorithms, which checkpoint and test convergence between rounds.
"""
