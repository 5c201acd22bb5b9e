"""DataFrame -> DataFrame building blocks. None of them runs an action, except where a step
must cut lineage (``ranking.global_positions``) or a caller asks for a write."""
