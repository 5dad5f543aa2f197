"""The jobs: each reads the stored tables of a folder, composes operators and
returns its result as a DataFrame; given an output folder it also performs
its writes.  Every job takes its paths and clock as arguments."""
