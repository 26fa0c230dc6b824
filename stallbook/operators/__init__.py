"""DataFrame transformations used by the load pipeline and the reports."""
