"""Writers whose reruns replace their own partitions and nothing else."""
