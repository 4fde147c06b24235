"""Storage for results and intermediate data on the shared file system."""
