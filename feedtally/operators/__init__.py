"""DataFrame-to-DataFrame operators, chained with ``df.transform``."""
