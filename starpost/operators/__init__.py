"""DataFrame -> DataFrame operators; the same code serves batch and streaming input
wherever Spark allows."""
