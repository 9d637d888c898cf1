"""DataFrame -> DataFrame operators of the producer and the load."""
