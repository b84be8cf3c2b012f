"""DataFrame operators used to build the jobs.

`legs`, `rotations`, `master` and `messages` contain the domain transformations. The other modules provide
generic joins, windows and graph algorithms that tolerate data skew: a hot key with a third of all rows
does not end up in a single task.
"""
