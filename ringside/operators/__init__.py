"""DataFrame -> DataFrame building blocks composed by the plans."""
