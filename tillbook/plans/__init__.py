"""Report plans: each report is a function from ``Sources`` and its
parameters to a lazy DataFrame."""
