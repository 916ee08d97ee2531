"""Table storage: the warehouse directory and scratch space on the shared file system."""
