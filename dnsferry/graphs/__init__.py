"""Graph jobs over origins and domains. Iterative algorithms checkpoint their state as tables in a workspace."""
