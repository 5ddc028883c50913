"""DataFrame -> DataFrame operators of the vessel-risk workload."""
