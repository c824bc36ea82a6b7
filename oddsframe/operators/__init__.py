"""DataFrame -> DataFrame operators over the betting tables."""
