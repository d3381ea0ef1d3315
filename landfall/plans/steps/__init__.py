"""Individual staging and load steps, each run on a full input table.

Use these to inspect one step's output in isolation when debugging unexpected warehouse counts.
"""
