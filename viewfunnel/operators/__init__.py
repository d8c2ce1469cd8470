"""DataFrame-to-DataFrame operators of the campaign report."""
