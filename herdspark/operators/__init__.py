"""DataFrame operators of the herd reports."""
