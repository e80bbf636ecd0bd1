"""Job output storage and run completion tracking."""
