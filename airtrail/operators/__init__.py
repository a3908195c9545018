"""DataFrame -> DataFrame operators of the transform."""
