"""DataFrame-level building blocks shared by the warehouse plans."""
